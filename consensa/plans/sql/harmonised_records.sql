-- uses: hospital_visits, registration_records, ethnicity_codes
SELECT r.*, ethnicity_label, ethnicity_supercat
FROM (SELECT participant_id, ethnos AS ethnicity_id, source_date, source
      FROM hospital_visits
      WHERE feed <> 'apc' OR NOT regexp_full_match(ethnos, '[0-9]')
      UNION ALL SELECT * FROM registration_records) r
LEFT JOIN ethnicity_codes ON code = ethnicity_id

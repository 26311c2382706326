-- uses: hospital_visits, ethnicity_codes
SELECT feed, raw_code, regexp_full_match(raw_code, '[0-9]') AS is_legacy, count(*) AS n_rows,
       count(DISTINCT participant_id) AS n_participants, code AS suggested_code
FROM (SELECT feed, ethnos AS raw_code, participant_id FROM hospital_visits
      UNION ALL SELECT 'registration', ethnicity_id, participant_identifiers_id FROM registration)
LEFT JOIN ethnicity_codes
    ON code = translate(trim(raw_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE raw_code IS NOT NULL AND raw_code NOT IN (SELECT code FROM ethnicity_codes)
GROUP BY feed, raw_code, code

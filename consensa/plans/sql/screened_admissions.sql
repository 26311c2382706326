-- uses: hospital_visits, ethnicity_codes
SELECT hospital_visits.*, e.uid AS ethnicity_cid,
       (SELECT uid FROM concept WHERE codesystem = 'source' AND concept_code = 'hes_apc') AS source_cid,
       CASE WHEN ethnos IS NULL THEN 'null_code'
            WHEN regexp_full_match(ethnos, '[0-9]') THEN 'legacy_code'
            WHEN date_text IS NULL THEN 'null_date'
            WHEN participant_id IS NULL THEN 'null_participant'
            WHEN e.uid IS NULL THEN 'unknown_code'
            WHEN source_date IS NULL THEN 'bad_date' END AS fault
FROM hospital_visits LEFT JOIN ethnicity_codes e ON e.code = ethnos
WHERE feed = 'apc'

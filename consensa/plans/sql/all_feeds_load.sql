-- uses: harmonised_records, ethnicity_codes
WITH offered AS (
    SELECT participant_id, e.uid AS ethnicity_cid, s.uid AS source_cid, source_date,
           participant_id IS NULL OR e.uid IS NULL OR source_date IS NULL AS is_bad
    FROM harmonised_records
    JOIN concept s ON s.codesystem = 'source' AND s.concept_code = if(source LIKE 'DAMS%', 'dams', lower(source))
    LEFT JOIN ethnicity_codes e ON e.code = ethnicity_id),
inserted AS (SELECT * EXCLUDE (is_bad) FROM offered WHERE NOT is_bad EXCEPT SELECT * FROM reported_ethnicity),
stored AS (SELECT * FROM reported_ethnicity UNION ALL SELECT * FROM inserted)
SELECT concept_code AS source,
       (SELECT count(*) FROM offered WHERE source_cid = uid) AS n_records,
       (SELECT count(*) FROM offered WHERE source_cid = uid AND is_bad) AS n_quarantined,
       (SELECT count(*) FROM inserted WHERE source_cid = uid) AS n_inserted,
       (SELECT count(*) FROM stored WHERE source_cid = uid) AS n_stored,
       (SELECT count(DISTINCT participant_id) FROM stored WHERE source_cid = uid) AS n_participants
FROM concept
WHERE codesystem = 'source' AND concept_code IN ('hes_apc', 'hes_op', 'hes_ae', 'dams')

-- uses: record_entries
WITH added AS (
    SELECT participant_id, ethnicity_cid, source_cid, source_date
    FROM record_entries SEMI JOIN participant ON id = participant_id
    WHERE ethnicity_cid IS NOT NULL AND source_cid IS NOT NULL AND source_date IS NOT NULL
    EXCEPT SELECT * FROM reported_ethnicity)
SELECT * EXCLUDE (id)
FROM (SELECT *, false AS is_new FROM reported_ethnicity UNION ALL SELECT *, true FROM added)
LEFT JOIN participant ON id = participant_id

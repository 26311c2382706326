-- uses: record_entries
SELECT *, count(*) AS n_rows
FROM (SELECT 'reported_ethnicity' AS table_name, * FROM reported_ethnicity
      UNION ALL SELECT 'reported_ethnicity', participant_id, ethnicity_cid, source_cid, source_date FROM record_entries
                WHERE ethnicity_cid IS NOT NULL AND source_cid IS NOT NULL AND source_date IS NOT NULL
      UNION ALL SELECT 'participant', id, NULL, NULL, NULL FROM participant
      UNION ALL SELECT 'participant', id, NULL, NULL, NULL FROM participant_record)
WHERE participant_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1

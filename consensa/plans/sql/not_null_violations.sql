-- uses: record_entries
SELECT *, CASE WHEN raw_value IS NULL THEN 'missing'
               WHEN column_name = 'source_date' THEN 'bad_date'
               ELSE 'unknown_code' END AS cause
FROM (SELECT record_seq, 0 AS entry_no, 'id' AS column_name, id AS raw_value FROM participant_record WHERE id IS NULL
      UNION ALL SELECT record_seq, 0, 'programme_cid', programme FROM participant_record
                WHERE NOT EXISTS (SELECT 1 FROM concept WHERE codesystem = 'programme' AND concept_code = programme)
      UNION ALL SELECT record_seq, entry_no, 'participant_id', NULL FROM record_entries WHERE participant_id IS NULL
      UNION ALL SELECT record_seq, entry_no, 'ethnicity_cid', ethnicity_code FROM record_entries
                WHERE ethnicity_cid IS NULL
      UNION ALL SELECT record_seq, entry_no, 'source_cid', source FROM record_entries WHERE source_cid IS NULL
      UNION ALL SELECT record_seq, entry_no, 'source_date', date_text FROM record_entries WHERE source_date IS NULL)

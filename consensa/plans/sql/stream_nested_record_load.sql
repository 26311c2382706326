-- uses: valid_records, nested_record_load
SELECT *, (SELECT count(*) FROM nested_record_load WHERE participant_id = id) AS n_reports
FROM (SELECT * FROM participant WHERE id NOT IN (SELECT id FROM valid_records)
      UNION ALL
      SELECT * EXCLUDE (record_seq) FROM valid_records QUALIFY record_seq = max(record_seq) OVER (PARTITION BY id))

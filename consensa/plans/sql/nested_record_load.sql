-- uses: valid_records, record_entries
SELECT *, false AS is_new FROM reported_ethnicity
UNION ALL
SELECT *, true
FROM (SELECT participant_id, ethnicity_cid, source_cid, source_date
      FROM record_entries JOIN valid_records USING (record_seq)
      EXCEPT SELECT * FROM reported_ethnicity)

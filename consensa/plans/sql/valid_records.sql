-- uses: encoded_records, record_entries
SELECT * FROM encoded_records
WHERE record_seq NOT IN (
    SELECT record_seq FROM record_entries WHERE ethnicity_cid IS NULL OR source_cid IS NULL OR source_date IS NULL)

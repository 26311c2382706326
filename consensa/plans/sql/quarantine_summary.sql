-- uses: screened_admissions, record_entries
SELECT 'apc' AS feed, fault AS reason,
       count(DISTINCT (participant_id, ethnos, date_text, record_key, provider, delivered_at)) AS n_distinct,
       count(*) AS n_rows
FROM screened_admissions
WHERE fault IN ('null_participant', 'unknown_code', 'bad_date')
GROUP BY fault
UNION ALL
SELECT 'participant_record', reason, count(*), count(*)
FROM (SELECT CASE WHEN id IS NULL THEN 'null_participant'
                  WHEN g.uid IS NULL THEN 'unknown_group'
                  WHEN p.uid IS NULL THEN 'unknown_programme'
                  ELSE entry_fault END AS reason
      FROM participant_record
      LEFT JOIN concept g ON g.codesystem = 'group' AND g.concept_code = group_code
      LEFT JOIN concept p ON p.codesystem = 'programme' AND p.concept_code = programme
      LEFT JOIN (SELECT record_seq,
                        arg_min(CASE WHEN ethnicity_cid IS NULL THEN 'unknown_code'
                                     WHEN source_cid IS NULL THEN 'unknown_source'
                                     WHEN source_date IS NULL THEN 'bad_date' END, entry_no) AS entry_fault
                 FROM record_entries GROUP BY record_seq) USING (record_seq))
WHERE reason IS NOT NULL
GROUP BY reason

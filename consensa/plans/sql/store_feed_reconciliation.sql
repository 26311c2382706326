-- uses: admission_reports
SELECT participant_id, count(*) FILTER (f.source_date = s.source_date) AS n_both,
       count(*) FILTER (s.source_date IS NULL) AS n_feed_only, count(*) FILTER (f.source_date IS NULL) AS n_store_only
FROM admission_reports f
FULL JOIN (SELECT * FROM reported_ethnicity
           WHERE source_cid = (SELECT uid FROM concept WHERE codesystem = 'source' AND concept_code = 'hes_apc')) s
    USING (participant_id, ethnicity_cid, source_date)
GROUP BY participant_id
HAVING n_feed_only + n_store_only > 0

-- uses: best_ethnicity
SELECT DISTINCT participant_id, best_ethnicity_code,
       CASE WHEN best_ethnicity_code IS NOT NULL THEN 'resolved'
            WHEN participant_id IN (SELECT id FROM participant) THEN 'no_reports'
            ELSE 'not_in_store' END AS status
FROM sample_stats LEFT JOIN best_ethnicity USING (participant_id)
WHERE participant_id IS NOT NULL

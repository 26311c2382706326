-- uses: apc_load, best_ethnicity, usable_codes
WITH tallies AS (
    SELECT participant_id, e.concept_code AS code, s.concept_code AS source, count(*) AS n, max(source_date) AS latest
    FROM apc_load JOIN concept e ON e.uid = ethnicity_cid LEFT JOIN concept s ON s.uid = source_cid GROUP BY ALL),
refreshed AS (
    SELECT participant_id,
           coalesce(first(code ORDER BY n DESC, latest DESC, source = 'dams', population_rank)
                        FILTER (source IN ('hes_apc', 'dams') AND population_rank IS NOT NULL),
                    max(code) FILTER (code = 'S'), '99') AS new_code
    FROM tallies LEFT JOIN usable_codes USING (code) GROUP BY participant_id)
SELECT participant_id, best_ethnicity_code AS old_code, new_code
FROM refreshed LEFT JOIN best_ethnicity USING (participant_id)
WHERE new_code IS DISTINCT FROM best_ethnicity_code

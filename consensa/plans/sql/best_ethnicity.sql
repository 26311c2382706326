-- uses: coded_reports, usable_codes
SELECT participant_id,
       coalesce(first(code ORDER BY n DESC, latest DESC, source = 'dams', population_rank)
                    FILTER (source IN ('hes_apc', 'dams') AND population_rank IS NOT NULL),
                max(code) FILTER (code = 'S'), '99') AS best_ethnicity_code
FROM (SELECT participant_id, code, source, count(*) AS n, max(source_date) AS latest FROM coded_reports GROUP BY ALL)
LEFT JOIN usable_codes USING (code)
GROUP BY participant_id

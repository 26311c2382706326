-- uses: best_ethnicity, coded_reports, usable_codes
WITH tallies AS (
    SELECT participant_id, code, population_rank, count(*) AS n, max(source_date) AS latest,
           first(source = 'dams' ORDER BY source_date DESC, source = 'dams') AS latest_is_form
    FROM coded_reports JOIN usable_codes USING (code)
    WHERE source IN ('hes_apc', 'dams') GROUP BY ALL),
others AS (
    SELECT participant_id, first(code ORDER BY n DESC, latest DESC, latest_is_form, population_rank) AS by_pool,
           first(code ORDER BY latest DESC, latest_is_form, population_rank) AS by_date
    FROM tallies GROUP BY participant_id)
SELECT method, standard_code, coalesce(code, standard_code) AS method_code, count(*) AS n_participants
FROM (SELECT best_ethnicity_code AS standard_code, unnest(['pooled', 'latest']) AS method,
             unnest([by_pool, by_date]) AS code
      FROM best_ethnicity LEFT JOIN others USING (participant_id))
GROUP BY ALL

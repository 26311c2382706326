-- uses: harmonised_records, ethnicity_codes, usable_codes
WITH votes AS (
    SELECT DISTINCT participant_id, code, source_date,
           CASE source WHEN 'HES_APC' THEN 1 WHEN 'HES_AE' THEN 2 WHEN 'HES_OP' THEN 3 ELSE 4 END AS source_rank
    FROM harmonised_records JOIN ethnicity_codes ON code = ethnicity_id
    WHERE participant_id IS NOT NULL AND source_date IS NOT NULL),
tallies AS (
    SELECT participant_id, code, count(*) AS n, max(source_date) AS latest,
           first(source_rank ORDER BY source_date DESC, source_rank) AS latest_source
    FROM votes GROUP BY ALL)
SELECT participant_id,
       coalesce(first(code ORDER BY n DESC, latest DESC, latest_source, population_rank)
                    FILTER (population_rank IS NOT NULL),
                max(code) FILTER (code = 'S'), '99') AS best_ethnicity_code,
       coalesce(max(n) FILTER (population_rank IS NOT NULL), 0) AS n_votes
FROM tallies LEFT JOIN usable_codes USING (code)
GROUP BY participant_id

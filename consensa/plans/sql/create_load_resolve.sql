-- uses: screened_admissions, usable_codes
SELECT participant_id,
       coalesce(first(code ORDER BY n DESC, latest DESC, population_rank) FILTER (population_rank IS NOT NULL),
                max(code) FILTER (code = 'S'), '99') AS best_ethnicity_code
FROM (SELECT participant_id, ethnos AS code, count(DISTINCT source_date) AS n, max(source_date) AS latest
      FROM screened_admissions WHERE fault IS NULL GROUP BY ALL)
LEFT JOIN usable_codes USING (code)
GROUP BY participant_id

-- uses: ancestry_unpivot, best_ethnicity
SELECT best_ethnicity_code, ancestry, count(*) AS n_participants, avg(value) AS mean_prop, median(value) AS median_prop,
       min(value) AS min_prop, max(value) AS max_prop
FROM (SELECT participant_id, ancestry, avg(prop) AS value FROM ancestry_unpivot WHERE prop BETWEEN 0 AND 1 GROUP BY ALL)
JOIN best_ethnicity USING (participant_id)
GROUP BY ALL

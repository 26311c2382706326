-- uses: compared_visits
SELECT provider, count(*) AS n_rows, count(*) FILTER (ethnos IN ('99', 'X', 'Z')) / count(*) AS unknown_share,
       count(*) FILTER (ethnos = 'S') / count(*) AS other_share, count(own_usable = best_usable) AS n_compared,
       avg((own_usable <> best_usable)::INTEGER) AS disagree_share
FROM compared_visits
GROUP BY provider

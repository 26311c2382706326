-- uses: compared_visits
SELECT feed, year(source_date)::INTEGER AS visit_year, best_ethnicity_code, count(*) AS n_rows,
       count(DISTINCT participant_id) AS n_participants, count(best_usable) FILTER (own_usable IS NULL) AS n_filled,
       count(*) FILTER (own_usable <> best_usable) AS n_overruled
FROM compared_visits
GROUP BY ALL

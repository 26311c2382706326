-- uses: harmonised_records, ethnicity_codes
SELECT from_code, code AS to_code, count(*) AS n_steps, count(DISTINCT participant_id) AS n_participants,
       avg(gap) AS mean_gap_days
FROM (SELECT *, lag(code) OVER in_order AS from_code, source_date - lag(source_date) OVER in_order AS gap
      FROM (SELECT DISTINCT participant_id, source_date, code
            FROM harmonised_records JOIN ethnicity_codes ON code = ethnicity_id
            WHERE participant_id IS NOT NULL AND source_date IS NOT NULL)
      WINDOW in_order AS (PARTITION BY participant_id ORDER BY source_date, code))
WHERE from_code IS NOT NULL
GROUP BY ALL

-- uses: daily_codes
SELECT participant_id, day AS valid_from, lead(day) OVER (PARTITION BY participant_id ORDER BY day) AS valid_to,
       code AS best_ethnicity_code
FROM (SELECT * FROM daily_codes QUALIFY code IS DISTINCT FROM lag(code) OVER (PARTITION BY participant_id ORDER BY day))

-- uses: hospital_visits
WITH tallies AS (
    SELECT participant_id, provider, feed, count(DISTINCT source_date) AS n, max(source_date) AS latest
    FROM hospital_visits WHERE participant_id IS NOT NULL AND source_date IS NOT NULL GROUP BY ALL),
winners AS (
    SELECT * FROM tallies WHERE provider IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY participant_id
        ORDER BY n DESC, latest DESC, list_position(['apc', 'ae', 'op'], feed), provider) = 1)
SELECT participant_id, provider, feed, coalesce(n, 0) AS n_days
FROM (SELECT DISTINCT participant_id FROM tallies) LEFT JOIN winners USING (participant_id)

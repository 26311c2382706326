-- uses: hospital_visits
SELECT feed, raw_id, min(id) AS stored_id, n_rows
FROM (SELECT feed, participant_id AS raw_id, count(*) AS n_rows FROM hospital_visits GROUP BY ALL)
JOIN participant ON ltrim(trim(id, ' '), '0') = ltrim(trim(raw_id, ' '), '0')
GROUP BY feed, raw_id, n_rows
HAVING count(*) = 1 AND stored_id <> raw_id

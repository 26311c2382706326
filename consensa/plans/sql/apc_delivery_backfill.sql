-- uses: screened_admissions
WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY delivered_at NULLS LAST) AS turn FROM screened_admissions),
deliveries AS (
    SELECT turn, delivered_at, count(*) AS n_rows,
           count(*) FILTER (fault IN ('null_participant', 'unknown_code', 'bad_date')) AS n_bad
    FROM numbered GROUP BY ALL),
inserted AS (
    SELECT min(turn) AS turn
    FROM numbered JOIN deliveries USING (turn)
    ANTI JOIN reported_ethnicity USING (participant_id, ethnicity_cid, source_cid, source_date)
    WHERE n_bad = 0 AND fault IS NULL
    GROUP BY participant_id, ethnicity_cid, source_date)
SELECT delivered_at, n_rows, n_bad, n_bad = 0 AS committed,
       (SELECT count(*) FROM inserted WHERE inserted.turn = deliveries.turn) AS n_inserted
FROM deliveries

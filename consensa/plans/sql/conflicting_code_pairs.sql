-- uses: harmonised_records
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY ethnicity_id) AS n_holders
    FROM (SELECT DISTINCT participant_id, ethnicity_id, ethnicity_supercat FROM harmonised_records
          WHERE participant_id IS NOT NULL AND ethnicity_supercat IS NOT NULL))
SELECT a.ethnicity_id AS code_a, b.ethnicity_id AS code_b, count(*) AS n_both,
       max(a.n_holders + b.n_holders) - n_both AS n_either, n_both / n_either AS overlap,
       bool_and(a.ethnicity_supercat = b.ethnicity_supercat) AS same_supercat
FROM held a JOIN held b ON a.participant_id = b.participant_id AND a.ethnicity_id < b.ethnicity_id
GROUP BY a.ethnicity_id, b.ethnicity_id

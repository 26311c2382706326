-- uses: harmonised_records, usable_codes
WITH answers AS (
    SELECT participant_id, source, first(code ORDER BY source_date DESC, population_rank) AS code
    FROM harmonised_records JOIN usable_codes ON code = ethnicity_id
    WHERE participant_id IS NOT NULL AND source_date IS NOT NULL GROUP BY ALL),
pairs AS (
    SELECT a.source AS source_a, b.source AS source_b, a.code AS code_a, b.code AS code_b
    FROM answers a JOIN answers b ON a.participant_id = b.participant_id AND a.source < b.source),
chance AS (
    SELECT source_a, source_b, sum(a.n * b.n) AS e
    FROM (SELECT source_a, source_b, code_a AS code, count(*) AS n FROM pairs GROUP BY ALL) a
    JOIN (SELECT source_a, source_b, code_b AS code, count(*) AS n FROM pairs GROUP BY ALL) b
        USING (source_a, source_b, code)
    GROUP BY ALL)
SELECT source_a, source_b, n_both, n_agree,
       (n_both * n_agree - coalesce(e, 0)) / nullif(n_both * n_both - coalesce(e, 0), 0) AS kappa
FROM (SELECT source_a, source_b, count(*) AS n_both, count(*) FILTER (code_a = code_b) AS n_agree
      FROM pairs GROUP BY ALL)
LEFT JOIN chance USING (source_a, source_b)

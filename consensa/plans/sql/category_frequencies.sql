-- uses: harmonised_records
SELECT *, n / nullif((SELECT count(*) FROM harmonised_records), 0) AS share,
       row_number() OVER (PARTITION BY level ORDER BY n DESC, category NULLS LAST)::INTEGER AS position
FROM (SELECT level, category, sum(one)::BIGINT AS n
      FROM (SELECT 'label' AS level, ethnicity_label AS category, 1 AS one FROM harmonised_records
            UNION ALL SELECT 'supercat', ethnicity_supercat, 1 FROM harmonised_records
            UNION ALL VALUES ('label', NULL, 0), ('supercat', NULL, 0))
      GROUP BY ALL)

-- uses: harmonised_records
SELECT source, date_trunc('month', source_date)::DATE AS visit_month, ethnicity_supercat, count(*) AS n_records
FROM harmonised_records
WHERE source LIKE 'HES%'
GROUP BY ALL

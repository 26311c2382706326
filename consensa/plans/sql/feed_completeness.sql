-- uses: harmonised_records, usable_codes
SELECT source, year(source_date)::INTEGER AS record_year, count(*) AS n_records, count(code) AS n_usable,
       count(*) FILTER (ethnicity_id = 'S') AS n_other, count(*) FILTER (ethnicity_id IN ('99', 'X', 'Z')) AS n_unknown,
       count(*) FILTER (ethnicity_id IS NULL) AS n_missing,
       count(*) FILTER (code IS NULL AND ethnicity_id NOT IN ('S', '99', 'X', 'Z')) AS n_unmapped,
       count(code) / count(*) AS usable_share
FROM harmonised_records LEFT JOIN usable_codes ON code = ethnicity_id
GROUP BY source, record_year

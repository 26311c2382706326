-- uses: admission_reports
SELECT *, false AS is_new FROM reported_ethnicity
UNION ALL SELECT *, true FROM (SELECT * FROM admission_reports EXCEPT SELECT * FROM reported_ethnicity)

SELECT codesystem, count(uid) AS n_codes, count(uid) = 0 AS is_missing
FROM (SELECT unnest(['group', 'programme', 'reported_ethnicity_code', 'source', 'ancestry']) AS codesystem)
LEFT JOIN concept USING (codesystem)
GROUP BY codesystem

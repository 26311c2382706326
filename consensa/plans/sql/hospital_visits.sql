SELECT *,
       CASE WHEN regexp_matches(date_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date_text NOT LIKE '0000%'
            THEN try_cast(left(date_text, 10) AS DATE) END AS source_date
FROM (SELECT 'apc' AS feed, 'HES_APC' AS source, * EXCLUDE (admidate), admidate AS date_text FROM apc
      UNION ALL SELECT 'op', 'HES_OP', * EXCLUDE (apptdate), apptdate FROM op
      UNION ALL SELECT 'ae', 'HES_AE', * EXCLUDE (arrivaldate), arrivaldate FROM ae)

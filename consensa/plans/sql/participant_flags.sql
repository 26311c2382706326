-- uses: coded_reports
SELECT participant_id, count(*) FILTER (code = 'S') > 0 AS got_other,
       count(*) FILTER (code IN ('99', 'X', 'Z')) > 0 AS got_unknown, count(*) AS n_reports
FROM coded_reports
GROUP BY participant_id

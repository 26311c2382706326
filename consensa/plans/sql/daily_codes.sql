-- Each participant's code on each day with a report, resolved afresh from all reports up to that day.
-- uses: coded_reports, usable_codes
WITH tallies AS (
    SELECT d.participant_id, d.day, code, source, count(*) AS n, max(source_date) AS latest
    FROM (SELECT DISTINCT participant_id, source_date AS day FROM coded_reports) d
    JOIN coded_reports r ON r.participant_id = d.participant_id AND r.source_date <= d.day
    GROUP BY ALL)
SELECT participant_id, day,
       coalesce(first(code ORDER BY n DESC, latest DESC, source = 'dams', population_rank)
                    FILTER (source IN ('hes_apc', 'dams') AND population_rank IS NOT NULL),
                max(code) FILTER (code = 'S'), '99') AS code
FROM tallies LEFT JOIN usable_codes USING (code)
GROUP BY participant_id, day

-- uses: best_ethnicity, coded_reports, usable_codes
WITH tallies AS (SELECT participant_id, code, count(*) AS n FROM coded_reports GROUP BY ALL)
SELECT best_ethnicity_code AS assigned_code, count(*) AS n_participants, sum(n)::BIGINT AS n_other_reports,
       count(*) / sum(count(*)) OVER () AS share
FROM tallies t JOIN best_ethnicity USING (participant_id)
WHERE code = 'S' AND NOT EXISTS (
    SELECT 1 FROM tallies u JOIN usable_codes USING (code) WHERE u.participant_id = t.participant_id AND u.n >= t.n)
GROUP BY best_ethnicity_code

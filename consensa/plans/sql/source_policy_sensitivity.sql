-- uses: best_ethnicity, coded_reports, usable_codes
WITH policies(policy, sources) AS (
    VALUES ('apc_only', ['hes_apc']), ('dams_only', ['dams']), ('dams_first', ['dams', 'hes_apc']),
           ('four_sources', ['hes_apc', 'hes_ae', 'hes_op', 'dams'])),
tallies AS (
    SELECT participant_id, code, source, count(*) AS n, max(source_date) AS latest,
           unnest((SELECT list(policy) FROM policies)) AS policy
    FROM coded_reports GROUP BY participant_id, code, source),
resolved AS (
    SELECT policy, participant_id,
           coalesce(first(code ORDER BY n DESC, latest DESC, list_position(sources, source), population_rank)
                        FILTER (list_contains(sources, source) AND population_rank IS NOT NULL),
                    max(code) FILTER (code = 'S'), '99') AS code
    FROM tallies JOIN policies USING (policy) LEFT JOIN usable_codes USING (code)
    GROUP BY policy, participant_id)
SELECT policy, count(participant_id) AS n_participants, count(*) FILTER (code <> best_ethnicity_code) AS n_changed,
       count(*) FILTER (code = 'S') AS n_other, count(*) FILTER (code = '99') AS n_unknown
FROM policies LEFT JOIN resolved USING (policy) LEFT JOIN best_ethnicity USING (participant_id)
GROUP BY policy

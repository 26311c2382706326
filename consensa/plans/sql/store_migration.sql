WITH vocabulary AS (SELECT uid, codesystem, concept_code FROM (FROM concept UNION ALL BY NAME FROM ancestry_concept)),
people AS (
    SELECT *, if(programme_cid IN (SELECT uid FROM vocabulary)
                 AND (group_cid IS NULL OR group_cid IN (SELECT uid FROM vocabulary)), 'moved', 'no_concept') AS outcome
    FROM participant),
moved AS (SELECT id FROM people WHERE outcome = 'moved'),
uses AS (
    SELECT 'participant' AS table_name, unnest(['group_cid', 'programme_cid']) AS column_name,
           unnest([group_cid, programme_cid]) AS uid, id, outcome
    FROM people
    UNION ALL
    SELECT 'reported_ethnicity', unnest(['ethnicity_cid', 'source_cid']), unnest([ethnicity_cid, source_cid]), participant_id,
           CASE WHEN ethnicity_cid NOT IN (SELECT uid FROM vocabulary) THEN 'no_concept'
                WHEN source_cid NOT IN (SELECT uid FROM vocabulary) THEN 'no_concept'
                WHEN participant_id NOT IN (FROM moved) THEN 'no_participant'
                ELSE 'moved' END
    FROM reported_ethnicity
    UNION ALL
    SELECT 'predicted_ancestry', 'ancestry_cid', ancestry_cid, participant_id,
           CASE WHEN ancestry_cid NOT IN (SELECT uid FROM vocabulary) THEN 'no_concept'
                WHEN participant_id NOT IN (FROM moved) THEN 'no_participant'
                WHEN prop NOT BETWEEN 0 AND 1 THEN 'bad_prop'
                ELSE 'moved' END
    FROM predicted_ancestry)
SELECT table_name, column_name, outcome, codesystem, concept_code, count(*) AS n_rows, count(DISTINCT id) AS n_participants
FROM uses LEFT JOIN vocabulary USING (uid)
GROUP BY ALL

WITH concept_uses(child_table, child_column, missing_value) AS (
    SELECT 'participant', 'group_cid', group_cid FROM participant
    UNION ALL SELECT 'participant', 'programme_cid', programme_cid FROM participant
    UNION ALL SELECT 'reported_ethnicity', 'ethnicity_cid', ethnicity_cid FROM reported_ethnicity
    UNION ALL SELECT 'reported_ethnicity', 'source_cid', source_cid FROM reported_ethnicity),
participant_uses(child_table, child_column, missing_value) AS (
    SELECT 'reported_ethnicity', 'participant_id', participant_id FROM reported_ethnicity
    UNION ALL SELECT 'sample_stats', 'participant_id', participant_id FROM sample_stats
    UNION ALL SELECT 'registration', 'participant_identifiers_id', participant_identifiers_id FROM registration)
SELECT *, count(*) AS n_rows
FROM (SELECT * FROM concept_uses WHERE missing_value NOT IN (SELECT uid FROM concept)
      UNION ALL SELECT * FROM participant_uses WHERE missing_value NOT IN (SELECT id FROM participant))
WHERE missing_value IS NOT NULL
GROUP BY ALL

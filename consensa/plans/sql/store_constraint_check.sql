WITH vocabulary AS (FROM concept UNION ALL BY NAME FROM ancestry_concept)
SELECT 'concept' AS table_name, 'unique' AS constraint_type, 'uid' AS column_names, count(*) AS n_rows
FROM (FROM vocabulary QUALIFY count(*) OVER (PARTITION BY uid) > 1)
UNION ALL SELECT 'concept', 'unique', 'concept_code,codesystem', count(*)
FROM (FROM vocabulary QUALIFY count(*) OVER (PARTITION BY concept_code, codesystem) > 1)
UNION ALL SELECT 'participant', 'unique', 'id', count(*)
FROM (FROM participant QUALIFY count(*) OVER (PARTITION BY id) > 1)
UNION ALL SELECT 'reported_ethnicity', 'unique', 'participant_id,ethnicity_cid,source_cid,source_date', count(*)
FROM (FROM reported_ethnicity r QUALIFY count(*) OVER (PARTITION BY r) > 1)
UNION ALL SELECT 'participant', 'foreign_key', unnest(['group_cid', 'programme_cid']),
                 unnest([count(group_cid) - count(g.uid), count(programme_cid) - count(p.uid)])
FROM participant LEFT JOIN vocabulary g ON g.uid = group_cid LEFT JOIN vocabulary p ON p.uid = programme_cid
UNION ALL SELECT 'reported_ethnicity', 'foreign_key', unnest(['participant_id', 'ethnicity_cid', 'source_cid']),
                 unnest([count(participant_id) - count(id), count(ethnicity_cid) - count(e.uid),
                         count(source_cid) - count(s.uid)])
FROM reported_ethnicity
LEFT JOIN participant ON id = participant_id
LEFT JOIN vocabulary e ON e.uid = ethnicity_cid
LEFT JOIN vocabulary s ON s.uid = source_cid
UNION ALL SELECT 'concept', 'not_null', *
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(['uid', 'concept_code', 'codesystem'])) FROM vocabulary) ON COLUMNS(*))
UNION ALL SELECT 'participant', 'not_null', *
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(['id', 'programme_cid'])) FROM participant) ON COLUMNS(*))
UNION ALL SELECT 'reported_ethnicity', 'not_null', *
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM reported_ethnicity) ON COLUMNS(*))
UNION ALL SELECT 'predicted_ancestry', 'not_null', *
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM predicted_ancestry) ON COLUMNS(*))
UNION ALL SELECT 'predicted_ancestry', 'foreign_key', unnest(['participant_id', 'ancestry_cid']),
                 unnest([count(participant_id) - count(id), count(ancestry_cid) - count(uid)])
FROM predicted_ancestry LEFT JOIN participant ON id = participant_id LEFT JOIN vocabulary ON uid = ancestry_cid

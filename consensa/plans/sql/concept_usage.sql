SELECT codesystem, concept_code, uid, count(id) AS n_references, count(DISTINCT id) AS n_participants
FROM concept
LEFT JOIN (SELECT id, unnest([group_cid, programme_cid]) AS uid FROM participant
           UNION ALL SELECT participant_id, unnest([ethnicity_cid, source_cid]) FROM reported_ethnicity) USING (uid)
GROUP BY ALL

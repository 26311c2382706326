-- The nested records whose own fields are sound.
SELECT record_seq, id, g.uid AS group_cid, coalesce(in_ngrl, false) AS in_ngrl, p.uid AS programme_cid
FROM participant_record
JOIN concept g ON g.codesystem = 'group' AND g.concept_code = group_code
JOIN concept p ON p.codesystem = 'programme' AND p.concept_code = programme
WHERE id IS NOT NULL

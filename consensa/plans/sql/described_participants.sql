-- uses: best_ethnicity
SELECT id AS participant_id, g.concept_code AS group_code, p.concept_code AS programme, best_ethnicity_code, in_ngrl
FROM participant
LEFT JOIN concept g ON g.uid = group_cid
LEFT JOIN concept p ON p.uid = programme_cid
LEFT JOIN best_ethnicity b ON b.participant_id = id

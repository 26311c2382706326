-- uses: research_extract, harmonised_records, nested_record_load, valid_records, usable_codes
WITH fed AS (
    SELECT participant_id, e.uid AS ethnicity_cid, s.uid AS source_cid, source_date
    FROM harmonised_records
    JOIN concept s ON s.codesystem = 'source' AND s.concept_code = if(source LIKE 'DAMS%', 'dams', lower(source))
    JOIN ethnicity_codes e ON e.code = ethnicity_id
    WHERE participant_id IS NOT NULL AND source_date IS NOT NULL),
stored AS (
    FROM reported_ethnicity
    UNION ALL ((FROM fed UNION SELECT * EXCLUDE (is_new) FROM nested_record_load) EXCEPT FROM reported_ethnicity)),
resolved AS (
    SELECT participant_id,
           coalesce(first(code ORDER BY n DESC, latest DESC, source = 'dams', population_rank)
                        FILTER (source IN ('hes_apc', 'dams') AND population_rank IS NOT NULL),
                    max(code) FILTER (code = 'S'), '99') AS new_code
    FROM (SELECT participant_id, e.concept_code AS code, s.concept_code AS source, count(*) AS n, max(source_date) AS latest
          FROM stored JOIN concept e ON e.uid = ethnicity_cid LEFT JOIN concept s ON s.uid = source_cid
          GROUP BY ALL)
    LEFT JOIN usable_codes USING (code)
    GROUP BY participant_id),
versions AS (
    SELECT participant_id, group_code, programme, in_ngrl, [0] AS turn FROM described_participants
    UNION SELECT participant_id, '100k_ca', '100k', true, [1] FROM fed
    UNION SELECT id, g.concept_code, p.concept_code, in_ngrl, [2, record_seq]
          FROM valid_records JOIN concept g ON g.uid = group_cid JOIN concept p ON p.uid = programme_cid),
republished AS (
    FROM versions ANTI JOIN withdrawal USING (participant_id) LEFT JOIN resolved USING (participant_id)
    QUALIFY turn = max(turn) OVER (PARTITION BY participant_id) AND in_ngrl)
SELECT participant_id,
       CASE WHEN participant_id IN (SELECT w.participant_id FROM withdrawal w) THEN 'withdrawn'
            WHEN n.participant_id IS NULL THEN 'left'
            WHEN o.participant_id IS NULL THEN 'joined'
            WHEN o.best_ethnicity_code IS DISTINCT FROM new_code THEN 'recoded'
            WHEN o.group_code IS DISTINCT FROM n.group_code OR o.programme IS DISTINCT FROM n.programme THEN 'regrouped'
            ELSE 'same' END AS change,
       o.best_ethnicity_code AS old_code, new_code, n.group_code, n.programme
FROM research_extract o FULL JOIN republished n USING (participant_id)

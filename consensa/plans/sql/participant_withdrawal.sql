-- uses: concurrent_loads, screened_admissions, valid_records, usable_codes
WITH held AS (
    SELECT *, 'participant' AS kind
    FROM (SELECT id AS participant_id FROM participant
          UNION SELECT participant_id FROM screened_admissions WHERE fault IS NULL
          UNION SELECT id FROM valid_records)
    UNION ALL SELECT participant_id, 'report' FROM concurrent_loads
    UNION ALL SELECT participant_id, 'ancestry' FROM predicted_ancestry
    UNION ALL SELECT participant_id, 'quarantine' FROM screened_admissions
              WHERE fault IN ('null_participant', 'unknown_code', 'bad_date')
    UNION ALL SELECT id, 'quarantine' FROM participant_record ANTI JOIN valid_records USING (record_seq)
    UNION ALL SELECT participant_id, NULL FROM withdrawal WHERE participant_id IS NOT NULL),
judged AS (SELECT *, bool_or(kind IS NULL) OVER (PARTITION BY participant_id) AS goes FROM held),
resolved AS (
    SELECT participant_id,
           coalesce(first(code ORDER BY n DESC, latest DESC, source = 'dams', population_rank)
                        FILTER (source IN ('hes_apc', 'dams') AND population_rank IS NOT NULL),
                    max(code) FILTER (code = 'S'), '99') AS code
    FROM (SELECT participant_id, e.concept_code AS code, s.concept_code AS source, count(*) AS n, max(source_date) AS latest
          FROM concurrent_loads JOIN concept e ON e.uid = ethnicity_cid LEFT JOIN concept s ON s.uid = source_cid
          GROUP BY ALL)
    LEFT JOIN usable_codes USING (code)
    GROUP BY participant_id)
SELECT participant_id,
       CASE WHEN NOT goes THEN 'kept' WHEN count(kind) > 0 THEN 'withdrawn' ELSE 'not_found' END AS outcome,
       count(kind) FILTER (goes) AS n_removed,
       count(*) FILTER (NOT goes AND kind = 'participant') > 0 AS is_participant,
       count(*) FILTER (NOT goes AND kind = 'report') AS n_reports,
       count(*) FILTER (NOT goes AND kind = 'ancestry') AS n_ancestry,
       count(*) FILTER (NOT goes AND kind = 'quarantine') AS n_quarantined,
       max(code) FILTER (NOT goes) AS best_ethnicity_code
FROM judged LEFT JOIN resolved USING (participant_id)
GROUP BY participant_id, goes

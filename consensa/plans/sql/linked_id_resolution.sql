-- uses: usable_codes
WITH RECURSIVE forms AS (
    SELECT DISTINCT participant_identifiers_id AS id, subject_id FROM registration
    WHERE participant_identifiers_id IS NOT NULL),
reachable(id, other) AS (
    SELECT id, id FROM forms
    UNION
    SELECT r.id, b.id FROM reachable r JOIN forms a ON a.id = r.other JOIN forms b ON b.subject_id = a.subject_id),
persons AS (SELECT id AS participant_id, min(other) AS person_id, count(*) AS n_ids FROM reachable GROUP BY id),
tallies AS (
    SELECT person_id, e.concept_code AS code, s.concept_code AS source, count(*) AS n, max(source_date) AS latest
    FROM (SELECT DISTINCT person_id, ethnicity_cid, source_cid, source_date
          FROM persons JOIN reported_ethnicity USING (participant_id))
    JOIN concept e ON e.uid = ethnicity_cid
    LEFT JOIN concept s ON s.uid = source_cid
    GROUP BY ALL),
resolved AS (
    SELECT person_id,
           coalesce(first(code ORDER BY n DESC, latest DESC, source = 'dams', population_rank)
                        FILTER (source IN ('hes_apc', 'dams') AND population_rank IS NOT NULL),
                    max(code) FILTER (code = 'S'), '99') AS best_ethnicity_code
    FROM tallies LEFT JOIN usable_codes USING (code) GROUP BY person_id)
SELECT participant_id, person_id, n_ids, best_ethnicity_code FROM persons LEFT JOIN resolved USING (person_id)

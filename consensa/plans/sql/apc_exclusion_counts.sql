-- uses: screened_admissions
SELECT outcome, count(o.outcome) AS n_rows
FROM (SELECT unnest(['null_code', 'legacy_code', 'null_date', 'null_participant', 'unknown_code', 'bad_date', 'repeat',
                     'already_stored', 'new']) AS outcome)
LEFT JOIN (
    SELECT CASE WHEN fault IS NOT NULL THEN fault
                WHEN row_number() OVER (PARTITION BY fault, participant_id, ethnos, source_date) > 1 THEN 'repeat'
                WHEN r.participant_id IS NOT NULL THEN 'already_stored'
                ELSE 'new' END AS outcome
    FROM screened_admissions
    LEFT JOIN (SELECT DISTINCT * FROM reported_ethnicity) r
        USING (participant_id, ethnicity_cid, source_cid, source_date)) o USING (outcome)
GROUP BY outcome

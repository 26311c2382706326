-- uses: screened_admissions, ethnicity_codes, apc_load
SELECT participant_id, uid AS ethnicity_cid, source_cid, source_date
FROM screened_admissions
JOIN ethnicity_codes ON code = translate(trim(ethnos, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE fault = 'unknown_code' AND source_date IS NOT NULL
EXCEPT SELECT * EXCLUDE (is_new) FROM apc_load

-- uses: screened_admissions
SELECT DISTINCT participant_id, ethnicity_cid, source_cid, source_date FROM screened_admissions WHERE fault IS NULL

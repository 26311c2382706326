SELECT concept_code AS code, uid, description AS ethnicity_label, supercategory AS ethnicity_supercat
FROM concept
WHERE codesystem = 'reported_ethnicity_code'

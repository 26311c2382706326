SELECT participant_id, e.concept_code AS ethnicity_code, e.description AS ethnicity_label, s.concept_code AS source,
       source_date
FROM reported_ethnicity
JOIN concept e ON e.uid = ethnicity_cid
JOIN concept s ON s.uid = source_cid

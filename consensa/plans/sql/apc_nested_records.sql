-- uses: hospital_observations
SELECT participant_id AS id, '100k_ca' AS group_code, true AS in_ngrl, '100k' AS programme,
       list({'ethnicity_code': ethnicity_code, 'source': 'hes_apc', 'source_date': source_date}
            ORDER BY source_date, ethnicity_code) AS reported_ethnicities
FROM hospital_observations
WHERE feed = 'apc' AND participant_id IS NOT NULL
GROUP BY participant_id

SELECT DISTINCT participant_identifiers_id AS participant_id, ethnicity_id, moment::DATE AS source_date, source
FROM (SELECT f.*, event_date AS moment, 'DAMS_CA' AS source
      FROM registration f JOIN event_detail e ON e.id = f.event_details_id
      UNION ALL
      SELECT f.*, metadata_date, 'DAMS_RD'
      FROM registration f
      JOIN rare_diseases_subject s ON s.id = f.subject_id
      JOIN rare_diseases_message m ON m.id = s.message_id)

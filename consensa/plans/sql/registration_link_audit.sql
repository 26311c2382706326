SELECT id AS registration_id, participant_identifiers_id AS participant_id,
       CASE WHEN event_details_id IS NULL AND subject_id IS NULL THEN 'no_link'
            WHEN event_details_id IS NOT NULL THEN 'event_missing'
            WHEN NOT EXISTS (SELECT 1 FROM rare_diseases_subject s WHERE s.id = f.subject_id) THEN 'subject_missing'
            ELSE 'message_missing' END AS reason
FROM registration f
WHERE NOT EXISTS (SELECT 1 FROM event_detail e WHERE e.id = f.event_details_id)
  AND NOT EXISTS (SELECT 1 FROM rare_diseases_subject s JOIN rare_diseases_message m ON m.id = s.message_id
                  WHERE s.id = f.subject_id)

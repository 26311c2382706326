-- uses: daily_codes, hospital_visits
SELECT record_key, v.participant_id, source_date AS visit_date,
       CASE WHEN source_date IS NOT NULL THEN code END AS code_as_of
FROM (SELECT * FROM hospital_visits WHERE feed = 'op') v
ASOF LEFT JOIN daily_codes d ON d.participant_id = v.participant_id AND v.source_date >= d.day

-- uses: hospital_visits
SELECT DISTINCT feed, participant_id, ethnos AS ethnicity_code, source_date
FROM hospital_visits
WHERE NOT regexp_full_match(ethnos, '[0-9]') AND source_date IS NOT NULL

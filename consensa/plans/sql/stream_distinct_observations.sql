-- uses: hospital_observations
SELECT * EXCLUDE (feed) FROM hospital_observations WHERE feed = 'op' AND participant_id IS NOT NULL

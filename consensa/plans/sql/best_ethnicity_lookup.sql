-- uses: best_ethnicity
SELECT * FROM best_ethnicity WHERE participant_id = (SELECT min(participant_id) FROM reported_ethnicity)

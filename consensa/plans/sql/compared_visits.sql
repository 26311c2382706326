-- Every visit with its participant's resolved code, and with its own and the resolved code where they are usable.
-- uses: hospital_visits, best_ethnicity, usable_codes
SELECT v.*, best_ethnicity_code, own.code AS own_usable, best.code AS best_usable
FROM hospital_visits v
LEFT JOIN best_ethnicity USING (participant_id)
LEFT JOIN usable_codes own ON own.code = ethnos
LEFT JOIN usable_codes best ON best.code = best_ethnicity_code

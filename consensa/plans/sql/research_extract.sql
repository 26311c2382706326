-- uses: described_participants, ethnicity_codes
SELECT participant_id, group_code, programme, best_ethnicity_code, ethnicity_label, ethnicity_supercat
FROM described_participants LEFT JOIN ethnicity_codes ON code = best_ethnicity_code
WHERE in_ngrl

-- uses: harmonised_records
SELECT participant_id, count(*) AS n_records,
       count(DISTINCT ethnicity_id) FILTER (ethnicity_supercat IS NOT NULL) AS count_exclude_not_known,
       count(DISTINCT ethnicity_id) + bool_or(ethnicity_id IS NULL)::INTEGER AS count_include_not_known
FROM harmonised_records
GROUP BY participant_id

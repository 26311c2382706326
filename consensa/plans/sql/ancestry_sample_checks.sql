-- uses: sample_points
SELECT *
FROM (SELECT participant_id, sample_id, participant_id IS NULL AS no_participant,
             count(participant_id) OVER (PARTITION BY participant_id) > 1 AS repeated_participant,
             len([x FOR x IN point IF x IS NULL OR isnan(x)]) > 0 AS has_missing,
             len([x FOR x IN point IF NOT isnan(x) AND (x < 0 OR x > 1)]) > 0 AS out_of_range,
             NOT has_missing AND NOT out_of_range
                 AND point[1] + point[2] + point[3] + point[4] + point[5] NOT BETWEEN 0.99 AND 1.01 AS bad_sum
      FROM sample_points)
WHERE no_participant OR repeated_participant OR has_missing OR out_of_range OR bad_sum

-- uses: harmonised_records
WITH leaders AS (
    SELECT participant_id, level, value
    FROM (SELECT participant_id, unnest(['label', 'supercat']) AS level,
                 unnest([ethnicity_label, ethnicity_supercat]) AS value
          FROM harmonised_records)
    GROUP BY participant_id, level, value
    QUALIFY rank() OVER (PARTITION BY participant_id, level ORDER BY count(value) DESC) = 1)
SELECT participant_id, max(verdict) FILTER (level = 'label') AS mode_label,
       max(verdict) FILTER (level = 'supercat') AS mode_supercat
FROM (SELECT participant_id, level, if(count(*) > 1, 'Unclear', max(value)) AS verdict FROM leaders GROUP BY ALL)
GROUP BY participant_id

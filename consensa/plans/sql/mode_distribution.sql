-- uses: participant_modes
SELECT *,
       row_number() OVER (PARTITION BY level ORDER BY n_participants DESC, modal_value NULLS LAST)::INTEGER AS position
FROM (SELECT level, modal_value, sum(one)::BIGINT AS n_participants
      FROM (SELECT 'label' AS level, mode_label AS modal_value, 1 AS one FROM participant_modes
            UNION ALL SELECT 'supercat', mode_supercat, 1 FROM participant_modes
            UNION ALL VALUES ('label', NULL, 0), ('supercat', NULL, 0))
      GROUP BY ALL)

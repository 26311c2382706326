-- uses: coded_reports
SELECT *, false AS exists_after
FROM (SELECT 'concept' AS object_name, count(*) AS n_rows_before FROM concept
      UNION ALL SELECT 'participant', count(*) FROM participant
      UNION ALL SELECT 'reported_ethnicity', count(*) FROM reported_ethnicity
      UNION ALL SELECT 'predicted_ancestry', 0
      UNION ALL SELECT 'vw_participant_ethnicity', count(DISTINCT participant_id) FROM coded_reports)

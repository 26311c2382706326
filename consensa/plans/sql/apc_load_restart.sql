-- uses: admission_reports, apc_load
SELECT *, (SELECT count(*) FROM apc_load WHERE participant_id = id) AS n_reports
FROM (SELECT * FROM participant WHERE id NOT IN (SELECT participant_id FROM admission_reports)
      UNION
      SELECT participant_id, (SELECT uid FROM concept WHERE codesystem = 'group' AND concept_code = '100k_ca'), true,
             (SELECT uid FROM concept WHERE codesystem = 'programme' AND concept_code = '100k')
      FROM admission_reports)

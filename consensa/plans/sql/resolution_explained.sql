-- uses: best_ethnicity, rank_candidates
SELECT b.participant_id, best_ethnicity_code, w.source AS winning_source, w.eth_count AS winning_count,
       r.ethnicity_code AS rival_code,
       CASE WHEN best_ethnicity_code = 'S' THEN 'other_fallback'
            WHEN best_ethnicity_code = '99' THEN 'unknown_fallback'
            WHEN r.row_rank IS NULL THEN 'only_code'
            WHEN w.eth_count <> r.eth_count THEN 'count'
            WHEN w.max_source_date <> r.max_source_date THEN 'recency'
            WHEN w.source <> r.source THEN 'source'
            ELSE 'prevalence' END AS decided_by
FROM best_ethnicity b
LEFT JOIN rank_candidates w ON w.participant_id = b.participant_id AND w.row_rank = 1
LEFT JOIN rank_candidates r ON r.participant_id = b.participant_id AND r.ethnicity_code <> w.ethnicity_code
QUALIFY row_number() OVER (PARTITION BY b.participant_id ORDER BY r.row_rank) = 1

-- uses: harmonised_records, usable_codes
SELECT sources, n_sources, count(*) AS n_participants, count(*) FILTER (n_codes > 0) AS n_with_usable,
       count(*) FILTER (n_codes > 1) AS n_conflicting
FROM (SELECT string_agg(DISTINCT source, '+' ORDER BY source) AS sources, count(DISTINCT source)::INTEGER AS n_sources,
             count(DISTINCT code) AS n_codes
      FROM harmonised_records LEFT JOIN usable_codes ON code = ethnicity_id
      WHERE participant_id IS NOT NULL
      GROUP BY participant_id)
GROUP BY sources, n_sources

-- uses: conflict_profile
SELECT measure, n_codes, count(*) AS n_participants
FROM (SELECT 'include_not_known' AS measure, count_include_not_known AS n_codes FROM conflict_profile
      UNION ALL SELECT 'exclude_not_known', count_exclude_not_known FROM conflict_profile)
GROUP BY ALL

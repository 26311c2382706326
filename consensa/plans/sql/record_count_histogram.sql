-- uses: conflict_profile
SELECT bin, 100 * bin - 50 AS lo, 100 * bin + 50 AS hi, count(*) AS n_participants
FROM (SELECT (n_records + 49) // 100 AS bin FROM conflict_profile)
GROUP BY bin

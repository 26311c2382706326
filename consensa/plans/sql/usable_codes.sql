-- The codes that name a definite category, most prevalent first.
SELECT unnest(codes) AS code, generate_subscripts(codes, 1)::INTEGER AS population_rank
FROM (SELECT ['A', 'C', 'H', 'J', 'N', 'L', 'M', 'B', 'K', 'D', 'R', 'F', 'G', 'P', 'E'] AS codes)

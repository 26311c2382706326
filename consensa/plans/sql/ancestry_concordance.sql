-- uses: sample_points, best_ethnicity, ethnicity_codes
SELECT *, count(*) AS n_samples, count(*) / sum(count(*)) OVER (PARTITION BY ethnicity_supercat) AS share
FROM (SELECT ethnicity_supercat,
             if(list_max(point) < 0.8, 'admixed',
                ['african', 'south_asian', 'east_asian', 'european', 'american'][list_position(point, list_max(point))]
             ) AS main_ancestry
      FROM sample_points
      JOIN best_ethnicity USING (participant_id)
      LEFT JOIN ethnicity_codes ON code = best_ethnicity_code
      WHERE len([x FOR x IN point IF x BETWEEN 0 AND 1]) = 5)
GROUP BY ethnicity_supercat, main_ancestry

-- uses: best_ethnicity
SELECT * FROM best_ethnicity

-- uses: described_participants
SELECT programme, group_code, best_ethnicity_code, count(*) AS n_participants,
       count(*) / sum(count(*)) OVER (PARTITION BY programme, group_code) AS share,
       sum(count(*)) OVER (PARTITION BY best_ethnicity_code) / sum(count(*)) OVER () AS overall_share
FROM described_participants
GROUP BY programme, group_code, best_ethnicity_code

-- uses: coded_reports, usable_codes
SELECT *, row_number() OVER (
           PARTITION BY participant_id
           ORDER BY eth_count DESC, max_source_date DESC, source_rank, population_rank)::INTEGER AS row_rank
FROM (SELECT participant_id, code AS ethnicity_code, source, count(*) AS eth_count, max(source_date) AS max_source_date,
             CASE source WHEN 'hes_apc' THEN 1 ELSE 2 END AS source_rank, population_rank
      FROM coded_reports JOIN usable_codes USING (code)
      WHERE source IN ('hes_apc', 'dams')
      GROUP BY participant_id, code, source, population_rank)

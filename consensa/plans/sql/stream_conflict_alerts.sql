-- uses: hospital_visits, usable_codes
SELECT participant_id, string_agg(code, ',' ORDER BY code) AS codes,
       list(earliest ORDER BY earliest)[2] AS conflict_date,
       max(latest) AS last_date
FROM (SELECT participant_id, code, min(source_date) AS earliest, max(source_date) AS latest
      FROM hospital_visits JOIN usable_codes ON code = ethnos
      WHERE participant_id IS NOT NULL AND source_date IS NOT NULL GROUP BY ALL)
GROUP BY participant_id
HAVING count(*) > 1

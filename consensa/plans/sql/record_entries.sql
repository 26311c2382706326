-- uses: ethnicity_codes
SELECT record_seq, entry_no, id AS participant_id, e.uid AS ethnicity_cid, s.uid AS source_cid,
       entry.ethnicity_code, entry.source, entry.source_date AS date_text,
       CASE WHEN regexp_matches(date_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date_text NOT LIKE '0000%'
            THEN try_cast(left(date_text, 10) AS DATE) END AS source_date
FROM (SELECT record_seq, id, unnest(reported_ethnicities) AS entry,
             generate_subscripts(reported_ethnicities, 1)::INTEGER AS entry_no
      FROM participant_record)
LEFT JOIN ethnicity_codes e ON e.code = entry.ethnicity_code
LEFT JOIN concept s ON s.codesystem = 'source' AND s.concept_code = entry.source

-- uses: encoded_records
SELECT *, 'untouched' AS outcome FROM participant WHERE id NOT IN (SELECT id FROM encoded_records)
UNION ALL
SELECT id, r.group_cid, r.in_ngrl, r.programme_cid,
       CASE WHEN p.id IS NULL THEN 'inserted'
            WHEN p.group_cid = r.group_cid AND p.in_ngrl = r.in_ngrl AND p.programme_cid = r.programme_cid
            THEN 'unchanged'
            ELSE 'updated' END
FROM encoded_records r LEFT JOIN participant p USING (id)
QUALIFY record_seq = max(record_seq) OVER (PARTITION BY id)

-- uses: hospital_visits
WITH coded AS (FROM hospital_visits WHERE record_key IS NOT NULL AND delivered_at IS NOT NULL AND ethnos IS NOT NULL),
opening AS (FROM coded QUALIFY delivered_at = min(delivered_at) OVER (PARTITION BY feed, record_key))
SELECT feed, first_code, ethnos AS added_code, count(*) AS n_visits
FROM (SELECT feed, record_key, ethnos FROM coded EXCEPT SELECT feed, record_key, ethnos FROM opening)
JOIN (SELECT feed, record_key, min(ethnos) AS first_code FROM opening GROUP BY ALL) USING (feed, record_key)
GROUP BY ALL

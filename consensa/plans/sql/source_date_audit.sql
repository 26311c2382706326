-- uses: hospital_visits
SELECT feed,
       CASE WHEN date_text IS NULL THEN 'missing'
            WHEN source_date IS NULL THEN 'unreadable'
            WHEN delivered_at IS NULL THEN 'no_delivery_time'
            WHEN source_date > delivered_at::DATE THEN 'future'
            WHEN source_date + 90 < delivered_at::DATE THEN 'late'
            ELSE 'on_time' END AS status,
       count(*) AS n_rows, min(source_date) AS first_date, max(source_date) AS last_date
FROM hospital_visits
GROUP BY ALL

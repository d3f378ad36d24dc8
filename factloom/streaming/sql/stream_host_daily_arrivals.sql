SELECT host, received_at::DATE AS arrival_date, count(*) AS num_rows
FROM web_events
WHERE host IS NOT NULL
GROUP BY ALL

WITH slots AS (
    SELECT metric_name, month_start, slot, count(*) AS num_users, sum(metric_array[slot]::DOUBLE) AS total
    FROM (SELECT *, unnest(generate_series(1, day(last_day(month_start)))) AS slot FROM stored_metric_arrays)
    GROUP BY ALL
)
SELECT metric_name, month_start, num_users, list(total ORDER BY slot) AS total_metric FROM slots GROUP BY ALL

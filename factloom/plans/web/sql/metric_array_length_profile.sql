SELECT
    month_start,
    metric_name,
    len(metric_array)::INT AS array_length,
    count(*) AS num_rows,
    (array_length = day(last_day(month_start))) IS TRUE AS is_complete
FROM stored_metric_arrays
GROUP BY month_start, metric_name, array_length

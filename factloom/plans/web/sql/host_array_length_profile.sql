SELECT month_start, len(user_array)::INT AS user_slots, len(metric_array)::INT AS hit_slots, count(*) AS num_rows
FROM $stream_host_reduced_activity
GROUP BY ALL

SELECT
    user_id,
    month_start,
    metric_name,
    slot,
    month_start + slot - 1 AS daily_date,
    metric_array[slot]::DOUBLE AS metric_value
FROM (SELECT *, generate_subscripts(metric_array, 1)::INT AS slot FROM stored_metric_arrays)

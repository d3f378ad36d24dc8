SELECT
    user_id::TEXT AS user_id,
    sum(1::BIGINT << (32 - age))::BIGINT AS total_int_value,
    right(lpad(bin(total_int_value), 33, '0'), 32) AS total_bit_value,
    (count(*) FILTER (age > 0))::INT AS combined_bits_count,
    max(age) > 0 AS monthly_active,
    bool_or(age BETWEEN 1 AND 7) AS weekly_active,
    bool_or(age = 1) AS daily_active
FROM (SELECT user_id, DATE '2023-01-31' - event_date AS age FROM $user_daily_hits)
WHERE age BETWEEN 0 AND 30
GROUP BY user_id
ORDER BY combined_bits_count DESC

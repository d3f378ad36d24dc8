SELECT
    user_id::TEXT AS user_id,
    sum(1::BIGINT << (31 - age))::BIGINT AS total_int_value,
    lpad(bin(total_int_value), 32, '0') AS total_bit_value,
    count(*)::INT AS combined_bits_count,
    true AS monthly_active,
    min(age) < 7 AS weekly_active,
    min(age) = 0 AS daily_active
FROM (SELECT user_id, DATE '2023-01-31' - event_date AS age FROM $user_daily_hits)
WHERE age BETWEEN 0 AND 30
GROUP BY user_id
ORDER BY count(*) DESC

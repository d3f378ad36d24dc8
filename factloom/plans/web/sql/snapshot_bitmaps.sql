WITH digits AS (
    SELECT *, [(age < 31 AND list_contains(dates_active, snapshot_date - age::INT) IS TRUE)::INT FOR age IN range(32)] AS bits
    FROM stored_user_snapshots
)
SELECT
    user_id,
    snapshot_date,
    ('0b' || array_to_string(bits, ''))::BIGINT AS total_int_value,
    array_to_string(bits, '') AS total_bit_value,
    list_sum(bits)::INT AS combined_bits_count
FROM digits

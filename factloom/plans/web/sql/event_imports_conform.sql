WITH trimmed AS (
    SELECT line_id, host, url, nullif(trim(COLUMNS('(user_id|device_id|event_time)'), ' '), '') AS '\1_text'
    FROM event_imports
),
typed AS (
    SELECT
        line_id,
        if(regexp_full_match(user_id_text, '[0-9]{1,20}'), try_cast(user_id_text AS DECIMAL(20, 0)), NULL) AS user_id,
        if(regexp_full_match(device_id_text, '[0-9]{1,19}'), try_cast(device_id_text AS BIGINT), NULL) AS device_id,
        host,
        url,
        CASE WHEN regexp_full_match(event_time_text, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?')
            AND event_time_text >= '0001' AND event_time_text[12:13] < '24'
            THEN try_cast(event_time_text AS TIMESTAMP)
        END AS event_time,
        list_where(['user_id', 'device_id', 'event_time'], [
            user_id IS NULL AND user_id_text IS NOT NULL,
            device_id IS NULL AND device_id_text IS NOT NULL,
            event_time IS NULL AND event_time_text IS NOT NULL
        ]) AS bad_columns
    FROM trimmed
)
SELECT * EXCLUDE (bad_columns), len(bad_columns) = 0 AS accepted, bad_columns FROM typed

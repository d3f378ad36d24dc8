WITH objects AS (
    SELECT user_id, if(try(json_type(activity)) = 'OBJECT', activity, '{}') AS activity FROM stored_device_activity
),
fields AS (
    SELECT user_id, key AS browser_type, if(type = 'ARRAY', value ->> '$[*]', NULL) AS texts
    FROM objects, json_each(activity)
    QUALIFY id = max(id) OVER (PARTITION BY user_id, key)
)
SELECT user_id, browser_type, date_list
FROM (
    SELECT *, [
        if(regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001', try_cast(text AS DATE), NULL)
        FOR text IN texts
    ] AS date_list
    FROM fields
)
QUALIFY bool_and((list_count(date_list) = len(date_list)) IS TRUE) OVER (PARTITION BY user_id)

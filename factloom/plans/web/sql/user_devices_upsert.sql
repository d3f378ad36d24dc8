WITH fresh AS $user_devices_load
SELECT *, if(user_id IN (SELECT user_id FROM stored_device_activity), 'updated', 'inserted') AS action FROM fresh
UNION ALL
SELECT *, 'kept' FROM stored_device_activity ANTI JOIN fresh USING (user_id)

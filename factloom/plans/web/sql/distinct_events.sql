SELECT DISTINCT * EXCLUDE (received_at) FROM web_events

SELECT * FROM $distinct_events

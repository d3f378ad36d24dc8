SELECT * FROM $user_daily_hits

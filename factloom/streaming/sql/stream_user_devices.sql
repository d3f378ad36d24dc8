SELECT * FROM $browser_dates

SELECT range::DATE AS snapshot_date FROM range(DATE '2023-01-01', DATE '2023-02-15', INTERVAL 1 DAY)

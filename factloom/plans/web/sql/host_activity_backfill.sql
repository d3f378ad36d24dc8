SELECT * FROM $host_snapshots WHERE snapshot_date <= '2023-01-31'

SELECT * FROM $host_snapshots WHERE snapshot_date = '2023-02-01'

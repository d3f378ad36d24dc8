SELECT * FROM $host_snapshots

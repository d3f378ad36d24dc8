"""Web event log jobs: snapshots, bitmaps, monthly arrays, browser maps and downstream reports."""

"""Game and box-score jobs: the fact table and its downstream reports."""

"""Structured Streaming jobs that update the tables incrementally.

The models in ``events`` and ``edges`` accept arbitrarily late data. They store their state in tables, and
each micro-batch appends only its changes. ``watermarked`` provides bounded-state operators for feeds with a
known maximum delay.
"""

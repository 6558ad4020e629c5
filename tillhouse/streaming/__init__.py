"""Structured Streaming jobs that load deliveries arriving throughout the day.

Every job can be restarted without losing or duplicating rows. No job uses a watermark: order lines
can be restated months later, so late-arriving rows are never dropped.
"""

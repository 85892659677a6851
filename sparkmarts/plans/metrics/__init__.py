"""Measurements by class: the month-partitioned metrics table and its summaries."""

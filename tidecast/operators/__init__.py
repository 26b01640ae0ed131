"""Reusable DataFrame operators: scans, joins, windows, ranking, upserts, sequences."""

"""Reusable DataFrame operators: ranking, numbering, merges, joins, profiling, sketches, graphs."""

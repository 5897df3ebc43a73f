"""Reusable DataFrame -> DataFrame operators: aggregates, order statistics, windows, joins, selection."""

"""Reusable DataFrame operators: joins, change-feed merges, table maintenance, quality rules."""

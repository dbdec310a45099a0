"""Column expressions for parsing raw feeds: missing-value markers, numbers, timestamps, statuses and CSV fields."""

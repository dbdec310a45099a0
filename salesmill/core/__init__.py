"""Core transformations from raw feeds to staging tables, the fact table and the daily aggregate."""

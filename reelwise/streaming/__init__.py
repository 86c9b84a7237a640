"""Structured Streaming jobs, and queries that backfill each one from a folder of tables.

A job accepts any streaming DataFrame with the required columns, and stores its tables and its
checkpoint in one folder. Queries and NAME_SQL constants follow the conventions of `reelwise.plans`.
"""

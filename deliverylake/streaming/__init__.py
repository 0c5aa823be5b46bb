"""Structured Streaming jobs (order upserts, gold load, KPI ledger, running aggregates) and their queries."""

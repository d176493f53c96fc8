"""Structured Streaming versions of the KPIs, the landing table and the quarantine."""

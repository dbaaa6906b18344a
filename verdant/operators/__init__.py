"""Reusable relational steps: joins, grouped aggregates, top rows per group."""

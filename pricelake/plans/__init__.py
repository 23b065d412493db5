"""Composed plans: staging, star schema, metrics, reports, quality and job entry points."""

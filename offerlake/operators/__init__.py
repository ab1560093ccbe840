"""Reusable DataFrame operators: click flags, daily and trailing activity,
per-user map reports, sketches and row-multiplying joins."""

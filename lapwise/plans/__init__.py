"""Tyre plans: candidate and requested plans, their predicted totals, ranking and bootstrap."""

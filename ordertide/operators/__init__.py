"""Reusable DataFrame operators: run assignment, run-indexed cutoffs,
deduplication, order lines, event-time windows, quantiles and top-n."""

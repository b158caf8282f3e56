"""Structured Streaming jobs: incremental ingest, cutoffed windows,
deduplication, the order-payment join, failure alerts and topic landing.

Each scheduled run calls :func:`ordertide.streaming.runner.run_pass`, which
processes what is available, commits to its checkpoint and stops; the next run
resumes from there.
"""

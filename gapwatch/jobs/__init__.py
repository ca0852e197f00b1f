"""Batch jobs that compute reports and store them: daily export, backfill,
all partners at once, late-arrival catch-up and the incremental landing."""

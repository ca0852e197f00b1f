"""Reusable DataFrame operators: interval joins, coverage tests, row hygiene,
interval sweeps, connected components and token matching."""

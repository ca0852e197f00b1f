"""Structured Streaming jobs over arriving service-order rows."""

"""Structured Streaming jobs that incrementally update tables and aggregates as files arrive."""

"""Streaming jobs that incrementally update the clean table and the reports as files arrive."""

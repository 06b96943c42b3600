"""Structured Streaming jobs that process the raw feeds incrementally as files arrive."""

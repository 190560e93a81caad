"""Structured Streaming jobs that incrementally update their result tables as log files arrive."""

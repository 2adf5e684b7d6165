"""Structured Streaming jobs that incrementally update stored tables while a study is recording."""

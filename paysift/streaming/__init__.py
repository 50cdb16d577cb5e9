"""Structured Streaming jobs. All process late rows and resume after a restart without data loss or duplicates."""

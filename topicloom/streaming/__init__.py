"""Structured Streaming jobs that update tables incrementally, and utilities to replay historical data through them."""

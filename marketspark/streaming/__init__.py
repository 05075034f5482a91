"""Structured Streaming forms of validation, auditing, revenue and sanctions."""

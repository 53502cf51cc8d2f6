"""Streaming tables, message converters, and idempotent sinks that tolerate micro-batch replays."""

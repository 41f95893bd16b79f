"""Structured Streaming consumers for the real-time pipeline stages and their monitors."""

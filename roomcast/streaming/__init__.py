"""Structured Streaming jobs over the activation log as it arrives."""

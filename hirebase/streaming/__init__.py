"""Continuous migration of landed lines with Structured Streaming, and the views it keeps."""

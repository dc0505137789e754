"""Structured Streaming jobs that keep the daily tables current from a stream of page hits."""

__all__ = []

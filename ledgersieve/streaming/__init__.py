"""Structured Streaming jobs that process incoming exports.

Entries can be recorded weeks after they are booked, and late data must not be dropped, so these jobs
use no watermark. Entry state is kept in Parquet tables that each micro-batch reads selectively,
rather than in a state store that would grow without bound.
"""

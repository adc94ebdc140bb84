"""Structured Streaming jobs that incrementally update persisted tables.

Rows can arrive arbitrarily late, so state cannot be evicted with a watermark. The jobs therefore keep
state in Parquet instead of on executors. Each job stores its checkpoint and tables under a single path
and resumes from there after a restart without data loss or duplication.
"""

"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Official statistics are revised for years, so rows can be arbitrarily late and a watermark would
drop valid data. Without one, Spark's state stores would hold the full history on the executors.
These jobs keep their state in tables instead, and each batch recomputes only the affected keys.
"""

"""Structured Streaming jobs that incrementally update output tables.

The jobs use no watermarks because late rows must never be dropped. Each job stores its
checkpoint and tables in one directory and resumes from there on restart.
"""

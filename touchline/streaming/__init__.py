"""Structured Streaming jobs that incrementally update stored tables.

Rows can arrive weeks late and must still be processed, so no job sets a watermark. Each job has
its own folder for its checkpoint and tables, and resumes from that checkpoint on restart.
"""

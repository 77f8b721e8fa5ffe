"""Structured Streaming jobs that clean and monitor records as they arrive.

Each ``start_*`` function takes a streaming DataFrame and an output folder and returns the running
query. A job restarted on the same folder resumes with exactly-once semantics. Late
records are never dropped, so no job uses a watermark.
"""

"""Streaming queries that update their results incrementally as rows arrive.

Each stream checkpoints its offsets and state under its output location and resumes from there
when restarted with the same location. No stream uses a watermark, so late data is never dropped.
"""

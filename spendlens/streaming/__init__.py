"""Structured Streaming jobs. Each stores its checkpoint alongside its tables and resumes from it on restart.

Source data can arrive years late, so no job sets a watermark and late data is never dropped.
"""

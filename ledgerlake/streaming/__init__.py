"""Structured Streaming jobs. Each can be stopped at any point and restarted from its checkpoint.

Records can arrive days late and must still be processed, so no job sets a watermark.
"""

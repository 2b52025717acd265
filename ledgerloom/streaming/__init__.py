"""Structured Streaming jobs that incrementally update tables as rows arrive.

Rows can arrive months late and none may be dropped, so a watermark cannot bound a state store. The
jobs keep their state in their output tables instead, and each micro-batch reads only what it needs.
"""

"""Structured Streaming jobs that update tables incrementally as registrations arrive.

Registrations can arrive more than a year late and must still be counted, so no job sets a watermark.
"""

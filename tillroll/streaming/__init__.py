"""Structured Streaming jobs that incrementally update tables as raw data arrives.

Each job takes input streams and a destination and returns a writer, which `runner` starts. No job
sets a watermark, because late data must be processed no matter how late it arrives.
"""

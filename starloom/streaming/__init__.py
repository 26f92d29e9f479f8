"""Structured Streaming jobs that keep stored tables up to date.

Each job stores its checkpoint in its output directory, so restarting with the same directory
resumes where it left off. Without an ``interval``, a job processes all available data and stops.
"""

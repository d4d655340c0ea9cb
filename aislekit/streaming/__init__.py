"""Structured Streaming jobs.

Each job stores its checkpoint in its output folder. Restarting a job with the same folder
resumes from the checkpoint without losing or duplicating rows.
"""

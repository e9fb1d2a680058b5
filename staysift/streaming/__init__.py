"""Structured Streaming jobs.

Each job stores its tables and checkpoint under one output directory. Restarting with the same
directory resumes from the checkpoint without losing or double-counting rows.
"""

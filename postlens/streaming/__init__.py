"""Structured Streaming jobs.

Each ``start_*`` function reads a landing folder and maintains tables in an output folder, which also holds the
query's checkpoint. When restarted with the same folders, a job resumes from that checkpoint. No job has a watermark:
late rows are always processed, and duplicates are detected however far apart they arrive.
"""

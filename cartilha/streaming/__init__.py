"""Structured Streaming jobs for the feed of new results.

Each job takes any streaming DataFrame, writes all available data to the lake and returns the stored
output; calling it again resumes from its checkpoint. Results can arrive weeks late and none may be
dropped, so no job sets a watermark.
"""

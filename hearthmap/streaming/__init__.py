"""Structured Streaming jobs over the update feeds.

Each job stores its checkpoint and tables under `output_dir` and resumes from them. By default it
processes all available files, stops, and returns its output table.
"""

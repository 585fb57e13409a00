"""Structured Streaming jobs that read files from landing directories.

Each job processes all available files and returns its output table, or keeps running if configured to in its
``StreamOptions``. When restarted with the same ``out_dir``, it resumes from its checkpoint.
"""

"""Streaming jobs that incrementally update tables in ``out_dir`` as files arrive in an input table's directory.

Each job processes the available data, commits after each micro-batch, and returns the current result. When restarted
with the same ``out_dir``, it resumes from its checkpoint. Late data is never dropped, so no job uses a watermark.
"""

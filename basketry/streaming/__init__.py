"""Structured Streaming jobs that incrementally update views, baskets, supports and offers as ratings arrive.

Each job takes a streaming DataFrame and a root directory for its checkpoint and tables. A job restarted
with the same root resumes where the previous run stopped, without losing or duplicating data.
"""

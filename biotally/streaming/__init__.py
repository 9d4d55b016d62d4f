"""Structured Streaming queries.

Each query takes a checkpoint location, or a directory to create one in, and resumes from it on
restart. Without a ``trigger``, it processes all available data and returns. With a trigger such as
``"10 seconds"``, it keeps running in the background.
"""

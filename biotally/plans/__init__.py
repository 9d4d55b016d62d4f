"""Predefined jobs that run on a directory of input tables.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output
also take an ``output_dir`` and write only to its subdirectories. When rerun with the same
``output_dir``, a batch job overwrites its output and a streaming job resumes from its checkpoint.
If ``output_dir`` is omitted, the job writes to a new directory under ``spark.checkpoint.dir``.
"""

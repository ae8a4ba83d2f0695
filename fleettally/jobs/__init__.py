"""Batch jobs that read from and write to storage paths. Each is safe to rerun after a failure.

Inputs and outputs are Parquet files or directories unless a job states otherwise.
"""

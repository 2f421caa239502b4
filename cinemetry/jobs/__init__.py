"""Batch jobs that write tables and reports under an output location.

Each job's named query runs the job on the datasets in a data folder, writes to a scratch location,
and returns the output.
"""

"""Batch analyses, grouped by domain.

Each analysis is a function that transforms DataFrames into a DataFrame. Its corresponding named query
takes ``(spark, data_dir)`` and runs the analysis on the datasets in that directory.
"""

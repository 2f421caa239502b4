"""Structured Streaming jobs that keep tables under an output location up to date.

These jobs must never drop late data, so watermarks cannot bound their state. State is therefore
stored in their Parquet tables rather than on the executors. Each job accepts a streaming
DataFrame from any source. With ``every=None`` it processes the available data and returns; with a trigger
interval such as "30 seconds" it runs until stopped. In both modes the next run resumes where it left off.
"""

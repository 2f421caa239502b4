"""Data sources and sinks: datasets, CSV and text files, output tables and scratch storage."""

"""Analyses of the movie catalogue."""

"""Analyses of sensor messages and readings."""

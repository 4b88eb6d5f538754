"""Batch jobs for the card warehouse, implemented as functions that take DataFrames and paths."""

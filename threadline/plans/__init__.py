"""Whole jobs: each reads tables from a folder and returns a DataFrame."""

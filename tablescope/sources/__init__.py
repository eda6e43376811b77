"""Readers that turn files and databases into normalised DataFrames."""

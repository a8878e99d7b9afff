"""Readers for the catalog tables, CSV files and CSV text."""

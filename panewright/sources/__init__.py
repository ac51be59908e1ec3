"""Readers that load tables, CSV files, directory trees, images and spreadsheet rows into DataFrames."""

"""Readers and writers for CSV input files, the published warehouse and relational databases."""

"""Readers and writers for Parquet tables, JSON input files, versioned tables and text submissions."""

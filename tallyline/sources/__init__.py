"""Readers and writers for text files, Parquet tables, stored result tables and scratch space."""

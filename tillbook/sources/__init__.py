"""Readers and writers for input files, lake tables, databases and scratch storage."""

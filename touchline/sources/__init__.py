"""Readers and writers for input tables, raw match files, combined CSV tables and stored results."""

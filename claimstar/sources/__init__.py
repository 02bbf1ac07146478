"""Readers and writers for extracts, CSV folders and workbooks, and the synthetic extract generator."""

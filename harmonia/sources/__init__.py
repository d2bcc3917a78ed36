"""Readers and writers: columnar tables, tab-separated extracts and relational databases."""

"""Readers for tables, text files and workbooks, and the store that jobs write to."""

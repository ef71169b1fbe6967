"""Readers for the catalogue feed and tables, and the text sinks."""

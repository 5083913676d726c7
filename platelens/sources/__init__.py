"""Readers for the catalog tables and for raw uploaded files."""

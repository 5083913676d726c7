"""Preparing text corpora for language-model training: quality, duplicates, personal data, mixing and archives."""

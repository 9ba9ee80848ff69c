"""Readers for source XML, account extracts, lookup files, delivered documents and stored tables."""

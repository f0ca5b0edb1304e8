"""Readers and writers of feed tables and raw line files."""

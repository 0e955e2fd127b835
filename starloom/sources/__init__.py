"""Data readers, writers and directory utilities."""

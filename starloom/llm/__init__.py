"""Text preprocessing for language model training: filter, deduplicate, decontaminate, count, format and pack.

A documents table has an integer ``doc_id`` column and a string ``text`` column. Unless documented otherwise:

- operators return one row per input row, including duplicates, and no rows for empty input;
- null text is treated as an empty string, and long texts are never truncated;
- other columns pass through regardless of name, unless overwritten by an output column with the same name.
"""

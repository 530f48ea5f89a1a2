"""Prepare tables for publication: dictionary-based renames, slug keys, row IDs and counters."""

"""Operators for preparing language-model training text: scans, deduplication, decontamination, scoring and mixing."""

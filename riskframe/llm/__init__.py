"""Preparation of text corpora for language-model training: deduplication, scans, scoring, token counts and packing."""

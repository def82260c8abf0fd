"""Preparation of language-model training text: filters, deduplication, scoring, mixing and storage."""

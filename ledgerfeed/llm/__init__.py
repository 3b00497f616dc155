"""Preparing text corpora for language-model training: filters, duplicates, fingerprints, tokens and archives."""

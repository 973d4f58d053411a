"""Preparing text corpora for language-model training: filters, tokens, archives and chat data."""

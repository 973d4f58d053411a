"""Shared column expressions and sequence helpers."""

"""Shared operator utilities: array representations of text, corpus-scale counting and count lookups."""

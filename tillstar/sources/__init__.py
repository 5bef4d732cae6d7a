"""Readers for the raw source formats and writers for the warehouse."""

"""Readers, parsers and writers for vacancy data and its lookup tables."""

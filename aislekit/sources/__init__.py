"""Readers and writers for tables, raw exports, small documents and saved models."""

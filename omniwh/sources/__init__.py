"""Readers and writers for raw extracts and external systems."""

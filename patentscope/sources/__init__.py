"""Readers for the raw extracts and writers for curated tables and reports."""

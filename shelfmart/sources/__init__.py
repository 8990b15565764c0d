"""Readers and writers for CSV feeds, the cleaned zone, the curated star schema and warehouses."""

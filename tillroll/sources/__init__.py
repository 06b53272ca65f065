"""Readers for the order tables, sales files and lookups, all with declared schemas."""

"""Readers that conform tables, workbooks, CSV exports and the live feed to a canonical schema."""

"""Readers for the raw tables and the landed files, and the snapshot table store."""

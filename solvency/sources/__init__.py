"""Declared schemas and readers of the raw tables and saved panels."""

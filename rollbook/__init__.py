"""Rollbook turns messy school-enrollment exports into audited, query-ready Spark tables."""

__version__ = "0.1.0"

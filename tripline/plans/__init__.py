"""Stored tables, end-to-end jobs and ready-to-run queries."""

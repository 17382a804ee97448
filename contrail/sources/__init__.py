"""Readers for the raw tables and CSV exports, and the text-report sink."""

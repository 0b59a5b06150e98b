"""Outputs: text lines, stored tables, quarantine tables and topic records."""

"""Inputs: stored tables, a watched folder of text files, captured topic
records, and generated users."""

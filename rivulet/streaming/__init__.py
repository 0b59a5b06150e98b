"""Structured Streaming forms of the operators.

Streams are read from stored tables (each new file is new input) or from a
topic; every query keeps its progress and state in a checkpoint folder under
the session's shared checkpoint folder, so a stopped query resumes where it
left off without losing or repeating input.
"""

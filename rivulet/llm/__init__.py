"""Operators for preparing training text: finding personal data, removing
benchmark leaks, duplicate lines, passages and documents, scoring quality,
toxicity and fluency, exact vector search, and packing token sequences.

Every operator takes DataFrames and returns a DataFrame. A null text counts as
an empty one. Operators read only the columns they name, so further columns of
the input neither disturb them nor appear in results unless stated. Nothing
else in the package imports this subpackage.
"""

"""Prepare training data for language models: filter, deduplicate, mix, tokenize, archive.

The rest of the library does not depend on this package. Operators that add columns overwrite any
input column of the same name and preserve all other columns.
"""

"""Operators for preparing language-model training text: quality, licences, languages,
duplicates, tokenizing, page extraction and sequence packing.

Every operator takes DataFrames and returns DataFrames; ``jobs`` applies them to a folder of
tables. Nothing else in the library depends on this package.
"""

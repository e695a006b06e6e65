"""Text-corpus preparation: deduplication, screening, pseudonyms, mixing, tokens and search.

Each module holds one operator on DataFrames and the job that applies it to a folder of
tables.  Nothing else in the library imports this package.
"""

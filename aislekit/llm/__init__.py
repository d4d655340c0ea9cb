"""Text corpus preparation for language-model training: filter, deduplicate, mix, tokenize and store.

The operators take DataFrames. ``queries`` applies each of them to a table in a data folder.
"""

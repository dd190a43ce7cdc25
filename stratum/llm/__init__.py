"""Preparing text corpora for language-model training: archives, duplicates, toxicity,
secrets, mixing, chat formatting, tokens, vector search and URL rules.

The operators take DataFrames and parameters; :mod:`stratum.llm.jobs` applies them to a folder
of tables.
"""

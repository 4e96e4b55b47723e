"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames: exact and
near-duplicate removal, quality rules, n-gram scoring, pseudonyms, licence
detection, source mixing, web archives, page text and tokenisation.
``queries`` applies them to the tables of a data folder.
"""

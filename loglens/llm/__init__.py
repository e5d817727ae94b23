"""Corpus preparation for language-model training: filtering, de-duplication, mixing, formatting.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies them to the tables of a folder.
"""

"""Operators that turn a raw text corpus into training data.

Each module takes and returns DataFrames: language identification, exact and near
deduplication, quality rules, personal-data search, source mixing, web archives,
license search, token files and sequence packing. `jobs` applies them to the tables of a
folder.
"""

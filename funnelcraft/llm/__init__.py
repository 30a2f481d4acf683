"""Preparation of text corpora for model training: scoring, cleaning, deduplication, packing.

Every operator takes DataFrames and column names and returns a new DataFrame with
its own columns only, so further columns of the input, whatever their names, never
clash. ``queries`` applies the operators to a folder of stored tables.
"""

"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface on DataFrames, and a
thin function of (spark, folder) that applies it to a table of that folder.
Operators read only the columns they name, so further columns, whatever their
names, do no harm.
"""

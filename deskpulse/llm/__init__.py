"""Operators that prepare text corpora for language-model training.

Each module holds one operator; ``queries`` applies them to a folder of
tables.  Operators take DataFrames, read only the columns they name and
return new ones, so further columns of the input never clash with theirs.
"""

"""Operators that prepare text corpora for language-model training.

Each operator takes a DataFrame of documents (an id column and a text column,
named by arguments) and returns a DataFrame.  Other columns of the input are
never read, so their names cannot clash with an operator's own.
"""

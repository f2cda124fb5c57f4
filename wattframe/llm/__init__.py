"""Operations for preparing text corpora: filtering, de-duplication, scoring, sharding and tokenizing.

Every operator takes and returns DataFrames, names its columns through
arguments and returns only the columns that it lists, so that further columns
of the input, whatever their names, never clash with its own.
"""

"""Operators that prepare text corpora for training language models.

Every module holds one operator with its own interface on DataFrames, and one
job ``(spark, folder) -> DataFrame`` that applies it to the tables of a folder
with production parameters.
"""

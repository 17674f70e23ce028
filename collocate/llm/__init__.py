"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface on DataFrames and, at
its end, a job of ``(spark, data_dir)`` that applies it to a whole table.
Nothing else in the library imports this package.
"""

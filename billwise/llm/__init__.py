"""Operators that prepare text corpora for training language models.

Every operator is a function from DataFrames to a DataFrame. ``corpora`` holds
the jobs that run them over a folder of tables.
"""

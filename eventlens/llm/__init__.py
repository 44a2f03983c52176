"""Operators that turn crawled text into training data.

Each module holds one operator: a general function over DataFrames and a thin
job that applies it to a folder of tables.  Nothing outside this package
imports it.
"""

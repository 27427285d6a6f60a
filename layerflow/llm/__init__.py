"""Operators that turn a raw text corpus into training data.

Each module holds one operator with a general interface and the query that
applies it, with production settings, to a folder of tables.
"""

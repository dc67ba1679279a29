"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface and one function of
``(spark, folder)`` that applies it to the tables in that folder.
"""

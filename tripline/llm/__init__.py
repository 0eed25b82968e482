"""Preparation of text corpora for training language models.

Each module holds one operation on DataFrames of documents or web pages;
``queries`` applies them to a folder of tables.  Nothing outside this
subpackage depends on it.
"""

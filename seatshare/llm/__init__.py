"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames and a job that applies it to the
``documents`` (or ``pages``) table of a data folder.
"""

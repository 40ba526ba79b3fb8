"""Preparation of large text corpora for training language models.

Each module holds one operator with a general interface and, below it, the report that applies
the operator to the tables ``documents``, ``pages``, ``labels`` and ``benchmark`` of a folder.
"""

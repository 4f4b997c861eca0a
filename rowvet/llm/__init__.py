"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general DataFrame interface; ``queries`` holds
the ready-made jobs that apply them to the ``documents`` and ``pages`` tables.
"""

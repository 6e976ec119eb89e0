"""Operators that prepare text collections for training language models.

Each module holds one operator with its own general interface; ``queries``
applies the operators to a folder of tables.
"""

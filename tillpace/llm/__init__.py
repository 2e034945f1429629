"""Operators that prepare text for training language models.

Each module holds one operator. Most are column functions, so they go straight
into ``select`` or ``filter`` and leave the other columns of a table alone.
"""

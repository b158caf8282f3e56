"""Operators for preparing training text: filtering, deduplication, scanning, tokenising and scoring.

Each module holds one operator with its own interface, and at its end the named
query that applies it to the ``documents`` table of a folder.  Nothing else in
the package imports this subpackage.
"""

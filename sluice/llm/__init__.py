"""Operators that prepare text, pages, vectors and chats for training language models.

Every operator takes and returns DataFrames.  ``words`` holds the shared
word splitting and hashing; ``queries`` applies each operator to the tables of
a folder; all other modules hold one operator each.
"""

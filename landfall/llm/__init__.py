"""Operators for preparing language-model training text.

Each module holds one operator with its own general interface, and the job
that applies it to the tables of a corpus folder (``documents``, ``pages``,
``benchmark``, ``labels``, ``conversations``).
"""

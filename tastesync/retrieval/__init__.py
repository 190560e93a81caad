"""Similarity search between two tables of vectors, neither of which needs to fit on one machine.

The search functions share two input schemas. Neither table may contain all-zero vectors:

- *items*: ``scope``, a unique ``item`` key of any type, ``vector`` and ``tag``;
- *queries*: ``scope``, a ``query`` key that is unique within its scope, ``vector`` and ``skip``.

A query is compared only with items in its scope, excluding those whose tag is in its ``skip`` array.
"""

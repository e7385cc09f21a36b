"""Prepare text corpora for language-model training.

A documents table has an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, every operator in this package follows these rules:

- Null text is treated as an empty string, and text is never truncated.
- A null ``doc_id`` is passed through, and duplicate rows produce duplicate results.
- Extra columns are ignored regardless of their names. Filters return them unchanged.
- Empty input produces an empty result with the usual schema.
- Results do not depend on row order or partitioning.
"""

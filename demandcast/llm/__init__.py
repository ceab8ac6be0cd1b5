"""Prepare text corpora for language-model training: scan, filter, deduplicate, mix and pack.

A *corpus* is a DataFrame with an integer ``doc_id`` and a ``text`` column. Some operators also require ``lang`` and
``source``. Unless documented otherwise, each operator:

- returns all input rows and columns with its output columns appended; an input column with the same name as an
  output column is replaced, and no other name collisions can occur;
- treats null text as empty and never truncates text;
- processes duplicate rows like any other rows, and returns an empty result for an empty corpus.

Nothing else in the library depends on this package.
"""

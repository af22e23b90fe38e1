"""Preparing a text corpus for training language models: cleaning, deduplication, scoring and tokenizing.

The operators take a DataFrame with an integer ``doc_id`` and a ``text``, and agree on odd input:

* A null text counts as an empty one. A text of any length is processed whole.
* An operator that judges each text by itself returns a row for every row, whatever its id.
* An operator that compares or orders documents leaves out rows without an id, and of rows that share an id
  takes the one with the greatest text.
* Other columns are carried along. One that has the name of a result column is replaced by it.
* An empty table gives an empty result with the usual columns.
"""

"""Preparing text corpora for language-model training: filtering, deduplication and packing.

Nothing else in the library depends on this subpackage. Its operators take DataFrames of documents
with an integer ``doc_id`` and a ``text`` column, and share these conventions:

* Null text is treated as empty, and texts are never truncated, regardless of length.
* Where order matters, rows are ordered by ascending id, with nulls last.
* Ids need not be unique. Rows with the same id but different text are distinct documents.
* Output columns overwrite input columns of the same name. No other names are reserved.
* Empty input produces an empty result with the usual schema.
"""

"""Training corpus preparation: filtering, deduplication, mixing, sharding and archiving.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Other columns are
ignored or passed through; an input column with the same name as an output column is overwritten.
Nothing else in the library depends on this subpackage.
"""

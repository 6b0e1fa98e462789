"""Text preprocessing for language-model training: filter, deduplicate, mix and tokenize.

Operators take a DataFrame with ``text`` and any other columns they document. There are two kinds:

* Row-wise operators preserve all rows and columns and add their output columns, replacing any
  with the same name. They are unaffected by null or duplicate ids.
* Cross-document operators return one row per ``doc_id`` and ignore extra columns. Rows with a
  null id are dropped and ids are deduplicated (`documents.deduplicate_by_id`).
"""

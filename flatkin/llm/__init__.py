"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise:

* A word is a sequence of characters other than ASCII whitespace (space and U+0009 to U+000D).
* Null text is treated as empty, and long texts are never truncated.
* Every row is treated as a document, even if it is a duplicate or its ``doc_id`` is null or not unique.
* Empty input produces empty output.
* Other columns are ignored, regardless of their names. When they are passed through, an output column
  replaces the input column of the same name.

Intermediate results that are read more than once are checkpointed to ``spark.checkpoint.dir``, so losing
an executor only reruns that executor's tasks.
"""

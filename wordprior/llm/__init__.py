"""Operators that turn a raw corpus into training data for language models.

All operators take a table with an integer ``doc_id`` and a string ``text``, and follow these rules:

* Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
* Rows with a null id are dropped. Rows that share an id are deduplicated, keeping the
  lexicographically greatest text. Both cases are logged.
* Texts are processed whole, so a task needs memory in proportion to its longest text.
* Other columns are ignored, regardless of their names.
* Empty input produces an empty result with the usual schema.

Intermediate results are written to ``spark.checkpoint.dir``, so losing an executor only requires
rerunning its tasks.
"""

"""Text preprocessing for language model training: filtering, deduplication, scoring and packing.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless
an operator documents otherwise, edge cases are handled as follows:

* Null text is treated as an empty string.
* Rows with a null ``doc_id`` are processed normally and rank last.
* Rows with the same id and text are one document, and each gets that document's result. Rows
  that share only the id are different documents.
* Other columns are never read, regardless of name, and filters pass them through unchanged.
* Empty input produces an empty result with the usual schema.
* Texts are never split. Task memory is bounded by a fixed batch size or the longest text.

The rest of the library does not depend on this package.
"""

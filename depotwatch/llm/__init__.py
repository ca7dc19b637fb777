"""Corpus preparation for language model training: filtering, deduplication, tokenization, sharding and audits.

Operators take and return DataFrames. Document operators require the columns ``doc_id`` (an integer) and
``text``, and follow these conventions:

- Other columns pass through unchanged, unless an output column of the same name replaces them.
- Null text is treated as an empty string.
- Rows with the same ``doc_id`` and ``text`` count as one document and all get the same result.
- A null ``doc_id`` is a valid ID, but ranks after non-null IDs when breaking ties.
- Empty input produces an empty result with the usual schema.

:mod:`depotwatch.llm.queries` applies each operator to the stored tables. Nothing else in the library depends on
this package.
"""

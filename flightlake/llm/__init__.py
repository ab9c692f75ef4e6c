"""Text corpus preparation for language-model training: filtering, deduplication, mixing and packing.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Words are delimited by ASCII whitespace, and null text is treated as empty.
- Each row is a document. Ids may be null or duplicated, and each duplicate row produces its own output row.
- Other columns pass through unchanged, unless an output column of the same name replaces them.
- Empty input produces an empty result with the usual output schema.
"""

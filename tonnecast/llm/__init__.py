"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and packing.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- null text is treated as an empty string, and empty input produces an empty result with the usual schema;
- invalid UTF-8 bytes are decoded as the replacement character;
- IDs may be null or duplicated, and each row is treated as a separate document;
- operators that pass input columns through overwrite any whose names collide with their output columns;
- texts are processed whole, so each text must fit in a single task's memory.
"""

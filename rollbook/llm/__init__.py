"""Text corpus preparation for language-model training: filtering, deduplication, mixing and sharding.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` and, where documented, ``lang``
or ``source``. Unless an operator states otherwise:

* it returns one row per input row, including duplicate rows and rows with a null or duplicate id;
* null text is treated as empty, and text is never truncated;
* other columns pass through, but any with the same name as an output column is overwritten;
* empty input produces empty output.

Nothing else in Rollbook depends on this subpackage.
"""

"""Text preparation for language-model training: filtering, deduplication, mixing, tokenization, sharding and search.

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text``; some also require ``source``.
Other columns may have any name. Operators that return documents pass those columns through, except that an added
column overwrites an input column of the same name.
"""

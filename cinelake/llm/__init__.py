"""Training-data operators: sharding, quality, URL rules, tokens, extraction, near copies, scoring.

Each module holds one operator with a general interface; ``jobs`` binds them
to the document and page tables.
"""

"""Operators that prepare text, pages and embeddings as training data.

Each module holds one operator with its own general interface;
``velotrip.llm.jobs`` applies them to whole tables.  Nothing outside this
subpackage imports it.
"""

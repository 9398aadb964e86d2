"""Preparation of language-model training data: sharding, tokens, duplicates, packing, filters and archives.

Every module works on tables of texts (``doc_id``, ``text`` and further
columns) and runs as Spark jobs.  Functions ending in ``_job`` take the session
and the folder that holds the source tables.
"""

"""Text corpus preparation for language model training.

Each operator is a module: ``quality_rules``, ``quality_classifier``, ``language``, ``jaccard``,
``decontamination``, ``mixing``, ``sharding``, ``token_counts``, ``token_store`` and ``warc``. ``queries``
applies them to the tables in a data directory. Nothing else in the library depends on this package.

Documents are rows with ``doc_id`` and ``text`` columns. Operators pass all other columns through regardless of
name, except that an output column overwrites an input column with the same name.
"""

"""Operators for preparing text corpora: filtering, near-duplicates,
decontamination, licences, sharding, nearest neighbours, language-model
scores, web archives and tokenisation.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to a folder of tables. Nothing outside this
subpackage imports it.
"""

"""Preparation of text corpora for language-model training, as Spark jobs over a documents table.

Every operator takes a DataFrame with the columns ``doc_id`` and ``text`` (and ``source`` where it
deals with origins) and returns a DataFrame. Nulls, empty texts and empty tables have a defined
result, stated with each operator.
"""

"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface and a job of
``(spark, tables_dir)`` that applies it to the ``documents`` or
``conversations`` table.
"""

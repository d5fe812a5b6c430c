"""Operators that prepare text for language-model training.

Each module holds one operator with a general interface and, below it, a
query of ``(spark, data_dir)`` that applies it to a whole table.
"""

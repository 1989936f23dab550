"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and a ``*_at(spark,
data_dir)`` runner over the tables stored in a folder. Nothing outside this
package imports it.
"""

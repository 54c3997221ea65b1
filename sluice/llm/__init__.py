"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a DataFrame interface; ``jobs`` holds the ready-made
jobs ``(spark, root) -> DataFrame`` over a folder of tables.  Nothing outside this
package depends on it.
"""

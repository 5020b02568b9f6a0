"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface, and a ``run_<job>(spark, tables_dir)``
function that applies it to a whole table.  Operators read only the id and text columns they are
given, so other columns of the input may have any name.
"""

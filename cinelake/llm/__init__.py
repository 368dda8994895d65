"""Operators for preparing text and vectors as language-model training data.

Nothing else in the library imports this subpackage.  :mod:`.queries` holds a
ready-made job for each operator over a folder of Parquet tables.
"""

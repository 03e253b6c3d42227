"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, operators take DataFrames with an integer ``doc_id`` column and a
``text`` column. Other columns are passed through or ignored, and output columns overwrite input
columns of the same name. Empty input produces an empty result with the usual schema. Texts are
never truncated on read, and invalid UTF-8 bytes are decoded as U+FFFD.
"""

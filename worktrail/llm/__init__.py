"""Corpus preprocessing for language model training. Nothing else in the library depends on it.

Unless documented otherwise, operators return all input rows, including duplicates, with their
results appended as columns. An output column overwrites an input column of the same name; all other
columns pass through. Null text is treated as an empty string, invalid UTF-8 bytes are replaced with
U+FFFD, and an empty DataFrame produces an empty result.
"""

"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame with an id and a text column and works on
whole texts. A null text counts as an empty one.
"""

"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Both are nullable, and the
input may be empty or contain duplicate rows; each operator documents how it handles these cases. Operators that add
columns overwrite input columns of the same name and preserve all others.
"""

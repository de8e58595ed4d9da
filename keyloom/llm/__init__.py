"""Operators that prepare text for training language models.

Every operator takes a DataFrame, the name of its ``text`` column and the columns to ``keep``, and
returns those columns followed by its output columns. Other input columns are ignored regardless of
their names. An output column replaces a passthrough column of the same name.
"""

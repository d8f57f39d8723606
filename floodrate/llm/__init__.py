"""Text preprocessing for language model training: cleaning, deduplication, scoring, tokenization and packing.

A *corpus* is a DataFrame with an integer ``doc_id`` and a ``text`` column. Operators read only the columns they
specify, so other columns can have any name. Nothing else in the library depends on this package.
"""

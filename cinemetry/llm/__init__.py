"""Operators that prepare a text corpus for language model training.

They filter, score, deduplicate, anonymize, mix and tokenize. ``queries`` applies each of them to a data
directory with production settings. Nothing else in the library depends on this package.

Unless documented otherwise, a word is a sequence of characters other than space and U+0009 to U+000D,
null text is treated as empty, and each input row is a separate document regardless of its id.
"""

"""Text corpus preparation for language-model training: filtering, deduplication, tokenising, packing and file formats.

Nothing else in the library depends on this package.
"""

"""Readers for stored tables, raw text files and exported datasets."""

"""Batch jobs that connect operators to input and output paths. Each job returns the data it wrote."""

"""Batch jobs and analyses, grouped by subject.

Each module contains DataFrame transformations, along with entry points of the form
`name(spark, data_dir)` that apply them to the input tables in `data_dir`.
"""

"""Operators that turn a web corpus into training data for language models.

Nothing else in castlake depends on this package. `queries` applies each operator to its input table.
"""

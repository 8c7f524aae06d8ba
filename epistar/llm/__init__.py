"""Jobs that prepare text for language-model training.

Each module holds one operator with its own docstring; ``queries`` applies them
to the tables of a folder. Nothing outside this package depends on it.
"""

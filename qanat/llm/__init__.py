"""Jobs that prepare text for training language models.

Each module holds one operator and its documentation; ``queries`` applies
them to whole tables. Nothing else in the library imports this subpackage.
"""

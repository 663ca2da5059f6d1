"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them."""

from flagfall.session import register_pickle_by_value

register_pickle_by_value(__name__)

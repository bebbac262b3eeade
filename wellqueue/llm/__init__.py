"""Operators that prepare text for training language models: extraction, filtering, deduplication and tokenisation.

Nothing else in the library depends on this package.
"""

from wellqueue.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

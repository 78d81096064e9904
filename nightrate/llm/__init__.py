"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package.
"""

from nightrate.runtime import register_pickle_by_value
from nightrate.sources import files

# Tokenizer classes are pickled and sent to executors with their loaders, which reference ``files``.
register_pickle_by_value(__name__)
register_pickle_by_value(files.__name__)

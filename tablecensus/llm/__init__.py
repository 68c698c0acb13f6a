"""Operators that turn a raw corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Each row is a separate document, even if its
id is duplicated or null. Where order matters, rows are sorted by id with nulls last, and ties are broken by content.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Prepare a text corpus for training: extraction, filtering, deduplication and tokenization.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- every row is a document and produces one output row, even if its id is null or duplicated;
- null text is treated as empty, and text of any length is processed without truncation;
- "first" means the smallest id, with null ids last and ties broken by a digest of the text;
- other columns are never read, regardless of name, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn a raw corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text``. Unless an operator documents otherwise:

- null text is treated as empty, and text of any length is processed without truncation;
- empty input produces an empty result;
- other columns are passed through, except that a result column replaces one of the same name;
- the three deduplication operators treat rows that share a ``doc_id`` as one document. A row with
  a null ``doc_id`` can't be ranked against others, so it is skipped and passes through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

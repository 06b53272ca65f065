"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. All operators follow these conventions:

- a *word* is a run of characters other than the space and the ASCII codes 9 to 13;
- null text is treated as empty, and text is never truncated: long documents are processed in
  chunks, so task memory stays within a small multiple of the document size;
- a null ``doc_id`` sorts last, and duplicate rows are counted separately;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

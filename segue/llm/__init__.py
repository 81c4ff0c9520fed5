"""Text corpus preparation for language model training: filtering, deduplication, scoring and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

* null text is treated as empty, and texts are never truncated;
* a *word* is a sequence of characters other than ASCII whitespace;
* other columns pass through unchanged, except that an output column replaces an input column of the same name;
* every input row gets a result, including duplicates and rows with a null id, and empty input yields empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` and handle edge cases consistently: rows
with a null id are dropped, rows are deduplicated by id (see ``corpus.deduplicate_by_doc_id``),
null text is treated as empty, text is read without truncation, other columns are ignored
regardless of name, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

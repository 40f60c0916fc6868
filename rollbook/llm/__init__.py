"""Text corpus preparation for LLM training: filtering, deduplication, search, tokenization and sharding.

A documents table has the columns ``doc_id`` and ``text``. Unless an operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- A null ``doc_id`` is preserved like any other id. Non-null ids take precedence when choosing among documents.
- Rows with the same id but different text are distinct documents. Duplicate rows get the same result.
- Other columns are ignored or passed through, whatever their names. Output columns overwrite any of the same name.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn crawled text into training data for language models.

Most take *documents*: a DataFrame with ``doc_id`` and ``text``. Unless a docstring says otherwise:

- Null text is treated as empty, invalid UTF-8 bytes are decoded as U+FFFD, and texts are never truncated.
- IDs may be null or duplicated. Each input row produces one output row, and empty input produces empty output.
- Reports contain ``doc_id`` and their own columns. Filters and cleaners preserve the input columns.
  Other columns are never read, regardless of their names.
- Intermediate tables are stored under ``spark.checkpoint.dir``, so jobs tolerate executor loss.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

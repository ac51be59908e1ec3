"""Corpus preprocessing for language-model training: filtering, deduplication, tokenization, packing and sharding.

The operators share these conventions:

- Documents are rows with an integer id column and a text column. Both column names are configurable.
- Operators that add columns preserve the input columns, overwriting any with the same name as an added column.
- Intermediate results are written to ``spark.checkpoint.dir``, so calling an operator triggers Spark jobs eagerly.

This package is pickled by value. Executors need NumPy, PyArrow, regex, xxhash and zstandard, but not the
library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text preprocessing for LLM training: filtering, deduplication, search, mixing, formatting and packing.

Nothing else in the library depends on this package. Its code is pickled by value and shipped with each task, so
executors need only numpy, pyarrow, xxhash and, for packing, tokenizers.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

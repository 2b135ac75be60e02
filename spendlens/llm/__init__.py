"""Text corpus preparation for language model training: filtering, deduplication, search and tokenization.

Nothing else in the library depends on this subpackage. Unless an operator documents otherwise, null text is treated
as empty, duplicate rows are processed identically and preserved, an empty input produces an empty result, and an
output column replaces any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Serialize this code with each task, so executors need the third-party dependencies but not the library itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Training corpus preparation for language models: extraction, filtering, deduplication, encoding and layout.

All operators follow the same conventions. Null text is treated as empty. Ids may be null or duplicated. An operator
that adds columns overwrites input columns of the same name and preserves all others. Empty input produces an empty
result with the same columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

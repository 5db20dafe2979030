"""Text corpus preparation for language model training: filtering, deduplication, tokenization and packing.

The rest of the library does not depend on this package. Its operators follow two conventions:

- Operators that add columns overwrite existing columns of the same name and pass all others through.
- Operators that return a new table read only the columns they name and ignore the rest.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with the tasks, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

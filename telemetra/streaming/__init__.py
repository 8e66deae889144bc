"""Structured Streaming forms of the jobs: the same transformations started as
queries with checkpoints, triggers and sinks."""

import sys

from pyspark import cloudpickle

# Spark first sets up a keyed processor in a Python process that does not see files sent along with an
# application (``--py-files``, ``addPyFile``), so processors carry the code of this package with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

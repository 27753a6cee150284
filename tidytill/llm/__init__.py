"""Text preprocessing for LLM training: extraction, filtering, deduplication and encoding.

Task code is pickled by value and shipped with the job, so executors need NumPy, PyArrow and the
other third-party dependencies, but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

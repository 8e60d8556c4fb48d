"""Text preprocessing for language models: filtering, deduplication, redaction, mixing, formatting and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

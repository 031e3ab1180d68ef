"""Spark jobs for energy-certificate panel data.

Ingest and clean landed certificate extracts, build the model-ready feature
table, profile its quality, summarise trends, test hypotheses, estimate
policy effects with fixed-effects and mixed models, segment authorities, and
train and explain predictive models, all as Spark DataFrame plans.

Functions of this package that run inside Python tasks (Arrow-batched
`mapInPandas`, pandas UDFs) are pickled by value, so executors need no
installed copy of the package.
"""

import sys

try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

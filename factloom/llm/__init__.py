"""Operators that prepare a text corpus for training language models.

Filters: ``quality``, ``language``, ``toxicity``, ``near_duplicates`` and ``decontamination``.
Metrics: ``token_counts`` and ``fingerprints``. Data layout: ``mixing``, ``sharding`` and ``warc``.
``jobs`` applies each of them to the stored corpus. Nothing else in factloom depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

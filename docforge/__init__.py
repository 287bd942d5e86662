"""docforge: turn database change streams into search-ready text documents on Spark.

The library is a set of ``Column -> Column`` and ``DataFrame -> DataFrame``
functions shared by batch backfills and Structured Streaming:

* ``docforge.sources``   read change-capture archives or topics, and the attachment store
* ``docforge.functions`` column expressions: envelope decoding, time conversion, text cleaning
* ``docforge.operators`` relational building blocks: record kinds, latest-per-key, entity
  tagging, set-similarity joins, connected components, the saveable text cleaner
* ``docforge.plans``     the end-to-end flows and reports over the change log
* ``docforge.sinks``     replay-safe append and keyed upsert writers
* ``docforge.streaming`` micro-batch runners built on ``foreachBatch`` and stateful operators
"""

import sys

from pyspark import cloudpickle

# Python code that runs on executors (pandas UDFs, mapInArrow, cogroups) is shipped
# with the task, so workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["schemas", "runtime"]

"""gridpulse: grid-frequency telemetry monitoring on Apache Spark.

The package turns polled XML meter payloads into telemetry, runs three
independent anomaly detectors (ordered rules with a per-station cooldown,
deviation thresholds, and a random forest trained on weakly labelled
history), archives telemetry as date-partitioned Parquet and keeps an alert
index. Every operator is a DataFrame -> DataFrame function, so the same code
serves batch backfills and Structured Streaming jobs.

Layout:

- ``functions``: column-expression helpers (number parsing and formatting,
  JSON variant access, time parsing, the XML reading parser).
- ``sources``: readers for payload landing folders, topic records and the
  Parquet archive, in batch and streaming form.
- ``operators``: the data work (ingest, decoding, rules, cooldown,
  thresholds, the model, alert documents and views).
- ``sinks``: topic, index and archive writers.
- ``streaming``: the long-running jobs, each resumable from a checkpoint.
- ``plans``: one function per named query, ``(spark, folder) -> DataFrame``.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's code with each task by value, so Python workers need
# no installed copy of it (the session may have been started elsewhere).
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

"""featurecast: feature engineering and exponential smoothing on Spark.

The library offers fitted feature stages (mean imputation, standard scaling,
one-hot encoding of category indexes, date-part extraction) as ``pyspark.ml``
stages that fit, chain, save and reload, and exponential smoothing of ordered
series as a parallel batch job or a stateful Structured Streaming job.

Subpackages:

* ``functions`` - Column builders (date parts, series-line parsing, index
  validation, sparse one-hot vectors).  All run inside the JVM.
* ``operators`` - the ``pyspark.ml`` stages and the ordered-scan engine that
  smooths series of any length in parallel.
* ``sources`` - readers for the metering tables and for headerless monthly CSV
  export files, batch or streaming.
* ``streaming`` - stateful smoothing, exactly-once sinks and keyed upserts for
  Structured Streaming.
* ``plans`` - the end-to-end jobs that a data team runs over the tables.
"""

__version__ = "0.1.0"

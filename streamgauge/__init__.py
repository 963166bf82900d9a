"""streamgauge: a PySpark engine for JSON-record ingestion pipelines and their metrics.

Records are generated, written as JSON-lines shard files, posted to a gateway as JSON-array
requests, published one record per message to a ``users`` topic, decoded and stored by a
micro-batch consumer, which reports one latency/throughput metric per batch on a ``metrics``
topic. This package expresses every step, and the monitoring of the whole path, as Spark
DataFrame and Structured Streaming jobs.

Layout:

* ``functions``  column expressions (strict JSON, record decoding, time, text formatting)
* ``operators``  DataFrame -> DataFrame transforms shared by batch and streaming code
* ``sources``    readers and writers for shard folders, topics and tables
* ``streaming``  the micro-batch consumer and the streaming monitors
* ``plans``      named jobs that read a folder of tables and return a result DataFrame
"""

__version__ = "0.1.0"

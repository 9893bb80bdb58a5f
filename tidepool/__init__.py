"""tidepool: Spark-native jobs for product-review text, records and message streams.

The package is organised by role:

* ``tidepool.functions`` - column expressions (tokenizing, payload decoding, review parsing).
* ``tidepool.sources`` - readers for tables, topics, JSON-lines files, databases and the user store.
* ``tidepool.operators`` - DataFrame -> DataFrame building blocks (text, records, joins, aggregates).
* ``tidepool.plans`` - whole batch jobs over a folder of tables, one function per report.
* ``tidepool.streaming`` - Structured Streaming jobs: ingestion, relay, enrichment, stateful views.

Every job is a lazy DataFrame plan; nothing is collected to the driver.
"""

__version__ = "0.1.0"

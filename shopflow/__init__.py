"""shopflow: retail order analytics on Spark DataFrames and Structured Streaming.

Modules are grouped by role:

* ``functions``  – column expressions (parsing, status folding, money sums, word tokens)
* ``operators``  – reusable DataFrame operators (ranking, merges, joins, sketches, graphs)
* ``sources``    – readers and writers (tables, text, CSV, Avro, JSON, catalog, landed lines)
* ``plans``      – the retail analyses, each a function from DataFrames to a lazy DataFrame
* ``streaming``  – the order-message pipeline (documents, quarantine, keyed state tables)
* ``jobs``       – runnable jobs of ``(spark, folder)`` that read the tables and call the above
"""

__version__ = "0.1.0"

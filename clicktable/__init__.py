"""clicktable: turn raw click/conversion logs into training data with Spark.

The package parses bit-packed click logs, fits per-feature vocabularies as
distributed tables, encodes and pads examples, reads and writes CSV and
TFRecord shards, batches and shards records for data-parallel trainers, and
fits, scores and evaluates models -- all as DataFrame plans.

Layout:

* ``functions`` -- column expressions (whitespace, packed tokens, arrays).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``sources``   -- table, text, CSV and TFRecord readers and writers.
* ``plans``     -- whole jobs that chain operators over input tables.
* ``streaming`` -- Structured Streaming jobs.
"""

__version__ = "0.1.0"

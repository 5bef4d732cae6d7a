"""tillstar: a retail sales warehouse built on Spark.

The library turns raw retail extracts (user accounts, payment cards, store
API responses, a product catalogue, sale lines and sale times) into a typed
star schema, validates its keys, and answers business questions over it.

Sub-packages:

* ``functions`` -- column expressions used by the cleaners and queries.
* ``operators`` -- DataFrame-level building blocks (joins, checks, windows).
* ``sources``   -- readers and writers for the raw formats and the warehouse.
* ``plans``     -- the cleaning/conforming jobs, the warehouse build and the
  business and analytics queries.
* ``streaming`` -- Structured Streaming jobs that keep the warehouse current.
"""

__version__ = "0.1.0"

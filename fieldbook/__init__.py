"""fieldbook: batch and streaming analytics on PySpark.

The library turns raw exports (fixed-width weather records, emergency call
exports, flight departures, airport lookups, sweet counts and bike trips) into
typed tables and answers parameterised questions about them.  Every job is a
DataFrame plan so Catalyst and the adaptive executor choose the physical
strategy; Python only assembles plans.

Packages:

* ``fieldbook.sources``   readers, writers, JDBC, object storage and catalog helpers
* ``fieldbook.functions`` column expressions (fixed-width cutting, lenient parsing, bands)
* ``fieldbook.operators`` reusable DataFrame operators (statistics, ranking, joins,
  sketches, de-duplication, graph iterations)
* ``fieldbook.plans``     the end-to-end jobs, one module per data set
* ``fieldbook.streaming`` Structured Streaming jobs with restartable state
"""

__version__ = "0.1.0"

"""tickwright: Spark-native analytics for exchange tick data and the data preparation around it.

The library is a set of functions that take and return Spark DataFrames:

* ``sources``   read the tick feed, raw tick files, the instrument list, JSON messages and JDBC tables;
* ``operators`` the tick analytics (series positions, closing runs, lock times, money flow), global ranking,
                cell-store merges and column jobs;
* ``functions`` column-level helpers (number text, timestamps, JSON, recovery from bad numbers);
* ``plans``     end-to-end jobs that read tables, run operators and write results;
* ``streaming`` Structured Streaming versions of the ingest and report jobs.
"""

__version__ = "0.1.0"

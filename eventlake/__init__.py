"""eventlake: build, validate, store and analyse event logs with Spark.

The library works on a five-column event envelope (event_name,
event_timestamp, event_category, event_value, entity_id) whose payload is
JSON text.  Everything is expressed with DataFrame operations so that
Catalyst plans the work and it scales out with the cluster:

* ``sources``   - reading the raw tables and the two Parquet layouts.
* ``functions`` - column expressions: ids, keyed random draws, names, dates,
                  JSON payload helpers.
* ``operators`` - DataFrame -> DataFrame building blocks (validation,
                  parsing, sessionisation, sketches, generators, ...).
* ``plans``     - end-to-end jobs that read tables from a folder and return
                  a result DataFrame.
* ``streaming`` - the feed ingest as a Structured Streaming job.
"""

__version__ = "0.1.0"

"""sightline: Spark jobs that turn scraped place-listing JSON into analysis-ready tables.

Raw pages are JSON objects whose top-level keys carry data (``HospitalBase:<id>``,
``Panorama:<id>``, ``ROOT_QUERY``). The package unpivots them into typed entity
records, resolves the links between records, merges partial sightings, cleans text,
derives listing features and writes CSV, JSON or Parquet, in batch or incrementally.

Layout:

* ``schemas``    declared schemas and output column orders
* ``sources``    readers and writers (Parquet tables, JSON envelopes, CSV parts)
* ``functions``  Column -> Column building blocks (cleaning, arrays, keys, flags)
* ``operators``  DataFrame -> DataFrame building blocks (parse, unpivot, join, merge)
* ``plans``      end-to-end jobs and reports, each a function of (spark, data_dir)
* ``streaming``  incremental versions of the jobs on Structured Streaming
* ``cli``        command line: run a report or a file job and write its result
"""

__version__ = "0.1.0"

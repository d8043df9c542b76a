"""casaflow: rental-listing analytics on Apache Spark.

The package turns captured search-result pages of a property portal into
listing logs, cleans the logs into typed tables, joins them to an area
dimension and reports rents, sizes and counts per area.  Everything is a
DataFrame job; the only Python that touches rows is the HTML page scanner,
which runs inside ``mapInArrow`` on the executors.

Layout:

* ``casaflow.schemas``    fixed schemas of every stored table
* ``casaflow.sources``    readers, log tables, model tables, exports
* ``casaflow.functions``  column expressions (cleaning rules, URL rules) and
                          the per-page HTML scanner helper
* ``casaflow.operators``  DataFrame -> DataFrame building blocks
* ``casaflow.plans``      runnable jobs of the form ``job(spark, data_dir)``
* ``casaflow.streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

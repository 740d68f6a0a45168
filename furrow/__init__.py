"""furrow: Spark jobs that turn delivered text files into tables and reports.

Modules:

* ``furrow.functions``  column expressions for parsing lines and tokenizing
* ``furrow.sources``    line readers, catalog tables over files
* ``furrow.operators``  DataFrame-in, DataFrame-out jobs per domain
* ``furrow.sinks``      text, CSV and Avro writers
* ``furrow.plans``      the jobs bound to tables and to input/output folders
* ``furrow.streaming``  ingestion of files landing in a watched folder
"""

__version__ = "0.1.0"

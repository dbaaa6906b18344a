"""verdant: score, sales, tree-survey, text-window and message-relay jobs on Spark.

Every job is a plain function from DataFrames (or a SparkSession and a data
folder) to a DataFrame. Batch jobs are declared with the DataFrame API so that
Catalyst prunes columns, pushes filters into the Parquet scan and picks the
join strategy at run time; stream jobs use Structured Streaming with
checkpoints so they survive restarts.

Subpackages:

* ``sources``   -- table readers, strict landed-CSV parsing, stream sources.
* ``functions`` -- column expressions (tokeniser, float text, UTF-8 repair, ...).
* ``operators`` -- reusable relational building blocks (joins, top-per-group, ...).
* ``plans``     -- the batch jobs, one module per domain.
* ``streaming`` -- the stream jobs and their sinks.
"""

__version__ = "0.1.0"

"""ballotlake: election-results ETL and reporting on Apache Spark.

The package turns stored result pages of an election web site and the
database tables loaded from them into analysis-ready DataFrames:

* ``sources``   -- readers for the lake tables, CSV link lists, JDBC tables
                   and folders of saved pages; CSV and Parquet writers.
* ``functions`` -- column expressions for the text clean-up the reports need
                   (no-break spaces, decimal commas, lenient and strict numbers).
* ``operators`` -- DataFrame -> DataFrame building blocks: page parsing and
                   extraction, zero filling of missing parties, joins and
                   aggregations behind the regional reports, data-quality checks.
* ``plans``     -- end-to-end batch jobs that chain the operators and write
                   their outputs (region extraction, municipality extraction,
                   loading the fact table, reloading a year).
* ``streaming`` -- Structured Streaming versions of the extraction and the
                   national totals that survive restarts.
* ``jobs``      -- one function per named query, taking ``(spark, base_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

"""kerbside: hourly air-quality and road-traffic tables from raw city sensor deliveries, on Spark.

The package is a set of DataFrame -> DataFrame operators (``operators``), Column expressions
(``functions``), readers and writers (``sources``), composed jobs (``plans``) and continuous
jobs (``streaming``). Jobs take a SparkSession and the folder holding the landed tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

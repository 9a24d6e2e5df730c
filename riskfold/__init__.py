"""riskfold: Spark-native analytics for auto-insurance policy portfolios.

The library cleans and profiles policy tables, reports loss ratios, claim
frequency and severity by segment and by month, tests differences between
segments, trains claim-probability and claim-severity models with Spark MLlib,
evaluates stored model outputs and turns them into risk-based premiums.

Layout:

* ``riskfold.sources``    reading and writing tables and upload files
* ``riskfold.functions``  column expressions (parsing, ratios, distributions)
* ``riskfold.operators``  DataFrame -> DataFrame building blocks
* ``riskfold.plans``      jobs over a folder of tables, one per report
* ``riskfold.streaming``  Structured Streaming ingestion and maintenance
"""

__version__ = "0.1.0"

"""sensorlake: Spark-native analytics for temperature and humidity sensor telemetry.

The package decodes broker records, raises threshold alerts, curates landed CSV
lines, loads a star-schema warehouse, reports on data quality and trains simple
anomaly and forecasting models. Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so batch jobs and Structured
Streaming jobs share one definition and Catalyst plans both.
"""

__version__ = "0.1.0"

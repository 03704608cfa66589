"""Models over curated readings: an anomaly classifier, a temperature
regressor, per-sensor autoregressive forecasts and range-based outlier
flags. Training runs on Spark ML, which aggregates statistics across
partitions; nothing is collected to the driver."""

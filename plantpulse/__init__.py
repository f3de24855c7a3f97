"""plantpulse: factory telemetry analytics on Spark.

Two plants report machine readings. Plant A counts products, plant B reports
time per machine condition and a power range. The package reads the plant
exports, landed CSV drops and the message log both plants publish to; computes
power KPIs in batch and as running streams; builds per-asset time-series
features; trains, saves and evaluates MLlib models for power, product count,
machine state and operating clusters; and scores arriving messages with them.

Everything is expressed with DataFrames, Spark SQL functions, MLlib pipelines
and Structured Streaming, so that Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"

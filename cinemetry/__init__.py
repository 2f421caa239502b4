"""Film catalogue, text, sensor telemetry and web traffic analytics on Apache Spark."""

__version__ = "0.1.0"

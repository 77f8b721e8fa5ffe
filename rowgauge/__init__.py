"""rowgauge: profile, score, clean and monitor large tables with Apache Spark."""

__version__ = "0.1.0"

"""Apache Spark ETL that loads card transactions from flat files into a validated star schema."""

__version__ = "0.1.0"

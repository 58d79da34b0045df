"""Credit-card default risk on Spark: spreadsheet ingestion, model tuning and risk banding."""

__version__ = "0.2.0"

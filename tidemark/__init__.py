"""Point-in-time analytics over prediction-market history, written as Spark jobs.

The package turns raw market, leg, price-bar, resolution and trade records into
typed, de-duplicated monthly Parquet releases with content-hash manifests, audits
them for data quality, and answers point-in-time questions over them.
"""

__version__ = "0.1.0"

"""Product classification on Spark: ingest, profile, featurize, train, explain, score and monitor."""

__version__ = "0.1.0"

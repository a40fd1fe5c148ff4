"""Machine learning models, trained on Spark, persisted as Parquet and reloaded for scoring."""

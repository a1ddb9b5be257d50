"""Model training and inference using ``pyspark.ml`` and DataFrame aggregations."""

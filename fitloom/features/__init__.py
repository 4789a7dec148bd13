"""Feature engineering as ``pyspark.ml`` stages that can be chained, tuned and saved."""

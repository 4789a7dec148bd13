"""Machine learning pipelines on Spark: load, clean, split, engineer features, train, score and evaluate."""

__version__ = "0.1.0"

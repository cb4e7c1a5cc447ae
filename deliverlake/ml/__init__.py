"""Models trained with Spark MLlib over the landed tables."""

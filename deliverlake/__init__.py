"""Ingestion and analytics of a delivery marketplace's event streams on Spark.

Broker topics are parsed against fixed schemas and landed as time-partitioned
tables with Structured Streaming; order, delivery, courier and review reports
run as distributed DataFrame queries over the landed tables.
"""

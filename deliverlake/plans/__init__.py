"""Batch queries of ``(spark, root)``: orders, deliveries, reviews, couriers, catalogue,
broker-record quality and lifecycle, exports and the three reports."""

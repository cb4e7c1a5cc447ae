"""Registry of the event topics of the delivery marketplace.

Each topic carries one kind of event as a JSON object. The schemas below are
the fixed input specification of ingestion: field names (case-sensitive, spelled
as the producers spell them), types and order. Landed tables hold these fields
in this order, followed by the calendar columns of ``timestamp``.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# The 17 topic schemas, as Spark DDL, in the order the producers declare them.
TOPIC_SCHEMAS: dict[str, str] = {
    "user_created_events": (
        "id STRING, timestamp TIMESTAMP, name STRING, email STRING, joinDate BIGINT, "
        "location STRUCT<lat: DOUBLE, lon: DOUBLE>, preferences STRING, dietRestrictions STRING, "
        "orderFrequency DOUBLE"
    ),
    "restaurant_created_events": (
        "id STRING, timestamp TIMESTAMP, host STRING, name STRING, currency INT, phone STRING, "
        "town STRING, slugName STRING, websiteLogoUrl STRING, offline STRING, "
        "location STRUCT<lat: DOUBLE, lon: DOUBLE>, cuisines STRING, rating DOUBLE, totalRatings DOUBLE, "
        "prepTime DOUBLE, minPrepTime DOUBLE, avgPrepTime DOUBLE, pickupEfficiency DOUBLE, "
        "menuItemIds STRING, capacity INT"
    ),
    "delivery_partner_created_events": (
        "id STRING, timestamp TIMESTAMP, name STRING, joinDate BIGINT, rating DOUBLE, "
        "totalRatings DOUBLE, experienceScore DOUBLE, speed DOUBLE, avgSpeed DOUBLE, "
        "currentOrderID STRING, currentLocation STRUCT<lat: DOUBLE, lon: DOUBLE>, status STRING"
    ),
    "menu_item_created_events": (
        "id STRING, timestamp TIMESTAMP, restaurantID STRING, name STRING, description STRING, "
        "price DOUBLE, prepTime DOUBLE, category STRING, type STRING, popularity DOUBLE, "
        "prepComplexity DOUBLE, ingredients STRING, isDiscountEligible BOOLEAN"
    ),
    "order_placed_events": (
        "timestamp TIMESTAMP, eventType STRING, orderId STRING, itemIds STRING, totalAmount DOUBLE, "
        "orderPlacedAt BIGINT, customerId STRING, restaurantId STRING, deliveryPartnerID STRING, "
        "deliveryCost DOUBLE, paymentMethod STRING, deliveryAddress STRUCT<lat: DOUBLE, lon: DOUBLE>, "
        "reviewGenerated BOOLEAN"
    ),
    "order_preparation_events": (
        "timestamp TIMESTAMP, eventType STRING, restaurantId STRING, orderId STRING, status STRING, "
        "prepStartTime TIMESTAMP"
    ),
    "order_ready_events": (
        "timestamp TIMESTAMP, eventType STRING, restaurantId STRING, orderId STRING, status STRING, "
        "pickupTime TIMESTAMP"
    ),
    "delivery_partner_assignment_events": (
        "timestamp TIMESTAMP, eventType STRING, restaurantId STRING, deliveryPartnerId STRING, "
        "orderId STRING, status STRING, estimatedPickupTime TIMESTAMP"
    ),
    "order_pickup_events": (
        "timestamp TIMESTAMP, eventType STRING, restaurantId STRING, deliveryPartnerId STRING, "
        "orderId STRING, status STRING, pickupTime TIMESTAMP, estimatedDeliveryTime TIMESTAMP"
    ),
    "partner_location_events": (
        "timestamp TIMESTAMP, eventType STRING, partnerId STRING, orderId STRING, "
        "newLocation STRUCT<lat: FLOAT, lon: FLOAT>, currentOrder STRING, status STRING, "
        "updateTime TIMESTAMP, speed FLOAT"
    ),
    "order_in_transit_events": (
        "timestamp TIMESTAMP, eventType STRING, orderId STRING, deliveryPartnerId STRING, "
        "restaurantId STRING, customerId STRING, currentLocation STRUCT<lat: FLOAT, lon: FLOAT>, "
        "estimatedDeliveryTime TIMESTAMP, pickupTime TIMESTAMP, status STRING"
    ),
    "delivery_status_check_events": (
        "timestamp TIMESTAMP, eventType STRING, userId STRING, restaurantId STRING, "
        "deliveryPartnerId STRING, orderId STRING, status STRING, estimatedDeliveryTime TIMESTAMP, "
        "current_location STRUCT<lat: FLOAT, lon: FLOAT>, nextCheckTime TIMESTAMP"
    ),
    "order_delivery_events": (
        "timestamp TIMESTAMP, eventType STRING, restaurantId STRING, deliveryPartnerId STRING, "
        "userId STRING, orderId STRING, status STRING, estimatedDeliveryTime TIMESTAMP, "
        "actualDeliveryTime TIMESTAMP"
    ),
    "order_cancellation_events": (
        "timestamp TIMESTAMP, eventType STRING, restaurantId STRING, userId STRING, orderId STRING, "
        "status STRING, cancellationTime TIMESTAMP"
    ),
    "user_behaviour_events": (
        "timestamp TIMESTAMP, eventType STRING, userId STRING, orderFrequency FLOAT, "
        "lastOrderTime TIMESTAMP"
    ),
    "restaurant_status_events": (
        "timestamp TIMESTAMP, eventType STRING, restaurantId STRING, capacity INT, prepTime FLOAT"
    ),
    "review_events": (
        "timestamp TIMESTAMP, eventType STRING, reviewId STRING, orderId STRING, customerId STRING, "
        "restaurantId STRING, deliveryPartnerId STRING, foodRating FLOAT, deliveryRating FLOAT, "
        "overallRating FLOAT, comment STRING, createdAt TIMESTAMP, orderTotal FLOAT, deliveryTime INT"
    ),
}

# Fields the producers declare non-null. Parsing does not enforce this; the
# data-quality checks count the records that break it.
REQUIRED_FIELDS: dict[str, str] = {
    "user_created_events": "id",
    "restaurant_created_events": "id",
    "delivery_partner_created_events": "id",
    "menu_item_created_events": "id",
    "order_placed_events": "orderId",
}

# Calendar columns appended to every landed row, and the folder layout of a
# landed table (``year=/month=/day=/hour=``).
CALENDAR_COLUMNS: tuple[str, ...] = ("year", "month", "day", "hour")

TOPICS: tuple[str, ...] = tuple(TOPIC_SCHEMAS)


def topic_schema(topic: str) -> StructType:
    """The parsed struct of one topic's messages."""
    if topic not in TOPIC_SCHEMAS:
        raise KeyError(f"unknown topic {topic!r}; known topics: {', '.join(TOPICS)}")
    return StructType.fromDDL(TOPIC_SCHEMAS[topic])


def field_names(topic: str) -> list[str]:
    return [f.name for f in topic_schema(topic).fields]


def landed_columns(topic: str) -> list[str]:
    """Column order of a landed table: the topic's fields, then the calendar."""
    return field_names(topic) + list(CALENDAR_COLUMNS)

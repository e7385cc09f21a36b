"""Temporary Spark configuration overrides for tests."""

# Disable auto-broadcast joins and AQE partition coalescing to plan as if all tables were large.
NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}

"""Sinks: feed folders, versioned keyed tables, range-split tables, Kafka, JDBC."""

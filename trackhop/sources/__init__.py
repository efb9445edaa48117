"""Sources: landed topic tables, track archives, feed files, stores, Kafka."""

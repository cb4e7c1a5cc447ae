"""Where the data comes from: broker records (Kafka or captured files) and landed tables."""

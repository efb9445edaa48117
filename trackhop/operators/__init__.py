"""DataFrame-to-DataFrame operators: parsing, pairing, keyed reads, aggregates."""

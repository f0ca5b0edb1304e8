"""DataFrame operators: ingestion, filters, pairing, windows, ranking and
watermarks."""

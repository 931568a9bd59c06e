"""Text corpus preparation: scans, filters, deduplication, mixing, sharding and token files."""

"""DataFrame operators for encoding, clustering, scoring and merging, independent of table names."""

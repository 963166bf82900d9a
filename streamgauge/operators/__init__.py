"""DataFrame -> DataFrame transforms of the ingestion path and its monitoring."""

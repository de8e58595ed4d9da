"""Document sources and output storage."""

"""Jobs that report on the contents, data quality and published outputs of all sources."""

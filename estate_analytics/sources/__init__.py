"""Table schemas, typed readers and writers."""

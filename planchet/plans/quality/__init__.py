"""Read-only data quality checks of the catalog against its constraints, its audit log and the landed files."""

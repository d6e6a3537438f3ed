"""Jobs that ingest landed JSON files into the catalogue."""

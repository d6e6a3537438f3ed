"""Jobs that create, migrate, update and purge the stored catalogue."""

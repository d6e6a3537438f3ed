"""Standard reports and the overview view."""

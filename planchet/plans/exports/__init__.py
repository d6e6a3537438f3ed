"""Jobs that export the catalogue to downstream systems."""

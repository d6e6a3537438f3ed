"""Graph analyses of the catalog: related types, and mints that share coins, keys or names."""

"""Storage I/O: table directories, the landing zone and shared scratch space."""

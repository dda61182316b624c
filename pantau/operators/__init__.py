"""DataFrame -> DataFrame transforms. None does I/O or reads the clock."""

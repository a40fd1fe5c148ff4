"""Column expressions for geometry, spatial grids, dates and times, and text parsing."""

"""Column expressions: wall-clock times, station codes, coordinates and text parsing."""

"""I/O for input tables, archives, the warehouse, CSV files and the geocoder."""

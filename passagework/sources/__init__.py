"""I/O for input files, stored tables, exports and scratch space."""

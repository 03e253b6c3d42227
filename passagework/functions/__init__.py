"""Column expressions for text, paths, timestamps, vectors and JSON."""

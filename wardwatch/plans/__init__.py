"""End-to-end jobs over stored layers, and one runnable job per query."""

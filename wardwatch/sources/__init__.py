"""Reading and writing of bronze files and stored tables."""

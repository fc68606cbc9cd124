"""Column-level functions: parsing, cleansing, keys, time decoding and labels."""

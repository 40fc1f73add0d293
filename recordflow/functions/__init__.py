"""Column expressions: Java-compatible splitting, tokenising, strict integer parsing,
lenient dates and byte decoding, all built from Spark's built-in functions."""

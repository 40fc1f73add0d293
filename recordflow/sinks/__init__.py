"""Text outputs: sorted key/value lines, per-bucket folders and named report files."""

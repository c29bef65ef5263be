"""Table readers and distributed scans of PBF extract files."""

"""Writers for partitioned tables, versioned tables and ordered text files."""

"""Writers: replace, append by partition, compact, export, publish."""

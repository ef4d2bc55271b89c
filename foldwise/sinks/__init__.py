"""Writers: reports and tables as partitioned text or Parquet folders, and a saved analysis."""

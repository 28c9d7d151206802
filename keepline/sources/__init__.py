"""Data lake readers and writers for uploads, training files, Parquet directories and catalog tables."""

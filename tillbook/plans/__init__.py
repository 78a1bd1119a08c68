"""Named jobs over a folder of the service's Parquet tables, one function per job."""

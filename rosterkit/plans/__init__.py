"""Named jobs.  Each takes a SparkSession and ``root``, the folder holding the
roster tables as ``<name>.parquet``, and returns a DataFrame.  Jobs that write
put their output under the session's shared scratch folder and return what
they read back."""

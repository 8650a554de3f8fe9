"""Jobs and reports. Each takes a SparkSession and a data directory, and returns a DataFrame.

The directory contains `<table>.parquet` files or is a warehouse written by earlier jobs. Jobs that write
take an `output` warehouse, which may be the data directory itself; by default they write to a new
directory under `spark.checkpoint.dir`. Reports that take `during` cover that range, with inclusive bounds.
"""

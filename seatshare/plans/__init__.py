"""The apportionment jobs: each module holds DataFrame-level functions and a
``*_job(spark, data_dir)`` entry point that reads the named tables."""

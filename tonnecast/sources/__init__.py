"""Read inputs and store results on any Hadoop-compatible file system."""

"""Storage jobs on partitioned Parquet history: retention, partition replacement, freezing, following."""

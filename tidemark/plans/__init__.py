"""Named jobs: each takes ``(spark, root)`` where ``root`` holds the tables."""

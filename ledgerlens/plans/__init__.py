"""Named jobs: each is a function of ``(spark, base_dir)`` over the warehouse tables."""

"""The NumPy steps that run inside tasks, each on a slice of about a megabyte or on one shard of bounded size."""

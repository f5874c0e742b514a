"""Built-in jobs that run against a data directory.

Each takes ``(spark, data_dir)`` and returns a flat DataFrame, with itemsets formatted as comma-separated IDs in
ascending order. Jobs that write output also take ``output_root``, which defaults to a new scratch directory.
Unless a job states otherwise, a *basket* is one user's distinct movies, rated or not; an itemset's *support*
is the fraction of all baskets that contain it; and *frequent* means a support strictly above 0.1.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a reference.
"""

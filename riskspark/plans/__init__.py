"""Named queries over the lender's data directory, each a function of (spark, data_dir).

Queries that write output use a new directory under `spark.checkpoint.dir`. Each module has a `_sql`
counterpart with equivalent DuckDB SQL, and the tests check that their results match.
"""

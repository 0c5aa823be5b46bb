"""Query functions f(spark, root) over the raw tables, whole jobs, and their reference SQL."""

"""Jobs and reports exposed as functions of ``(spark, data_dir)``, where ``data_dir`` contains a recorded dataset.

Each job runs end to end in a scratch lake and returns the data it wrote. Where a result can be expressed in SQL,
an equivalent DuckDB query is defined next to the function, and the tests check that the results match.
"""

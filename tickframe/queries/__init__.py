"""Named jobs and reports. Each is a function ``(spark, data_dir, **options) -> DataFrame``.

``data_dir`` is the directory containing the input tables. Common options:

- ``output_root``: the lake a job writes to. If omitted, the job creates a new lake in the shared directory.
- ``lake_root``: the lake a report reads stored tables from. If omitted, the report computes them from the inputs.

Most functions have a matching ``_SQL`` constant: a DuckDB query that produces the same result for the default
options. The tests use it as the reference implementation; Spark never runs it.
"""

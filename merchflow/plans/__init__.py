"""Job definitions for the merchant's data pipelines.

Each public function that takes `(spark, source_dir)` runs one job on the tables in that directory and
returns its result. Jobs that write tables also take `output_dir`, which defaults to scratch storage.
Where a `.sql` file of the same name exists, it is an independent reference implementation for the tests.
"""

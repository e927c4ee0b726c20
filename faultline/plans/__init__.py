"""Jobs over the test-floor tables; each public job takes ``(spark, root)``.

``root`` is the folder holding the Parquet tables (``<root>/<table>.parquet``).
"""

"""Ready-made jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``: the raw topic
records (``tracking_records``), replay dumps (``tracking_envelopes``), the
old archive (``event_archive``) and the location file (``location_lines``).
"""

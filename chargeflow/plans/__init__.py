"""The reports: each ``f(spark, data_dir) -> DataFrame`` over the landed tables.

``recharge`` holds the recharge metrics and analytics, ``payments`` the payment ones,
``operations`` the read-position and ingest reports, ``models`` the learned views,
``typed_tables`` the decode-once landing that reports can read instead of raw payloads.
"""

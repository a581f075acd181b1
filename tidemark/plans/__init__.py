"""Jobs over a folder of tables: each reads the tables it needs by name,
runs one operator or pipeline and returns the resulting DataFrame.

Every job takes ``(spark, tables_dir)``; tables are Parquet under
``tables_dir`` named ``<table>.parquet``.  Jobs that write (sinks, streams,
new versions, fact loads) write under the session's shared work folder and
return what they wrote, read back.
"""

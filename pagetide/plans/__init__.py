"""Jobs over a folder of page-view tables: each takes ``(spark, folder)`` and returns a DataFrame."""

"""Jobs: each reads the stored tables under a root folder and returns a DataFrame.

Every job takes ``(spark, root, ...)``; ``root`` holds ``<table>.parquet`` folders.
"""

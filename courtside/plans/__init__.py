"""Runnable jobs: each takes ``(spark, data_dir)``, reads the league tables it
needs from the folder and returns its answer as a lazy DataFrame."""

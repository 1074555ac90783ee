"""Jobs: each takes a SparkSession and the folder of landed feeds and returns a DataFrame.

Jobs that store tables write under a fresh run folder inside the shared
``spark.checkpoint.dir`` unless a :class:`~panelcast.sources.store.TableStore`
is passed, in which case runs resume against what that store already holds.
"""

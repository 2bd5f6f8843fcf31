"""loomstat: analytics jobs for tables, text and event streams on Apache Spark.

The package is organised by role:

* ``sources``   -- readers and writers (Parquet tables, delimited text, CSV, partitioned data);
* ``functions`` -- column expressions (word extraction, hashtags, location labels, formatting);
* ``operators`` -- DataFrame-to-DataFrame building blocks (grouped statistics, rankings,
  sliding windows, vocabularies and TF-IDF, categorical encodings);
* ``models``    -- clustering, topic models and classifier tuning on ``pyspark.ml``;
* ``plans``     -- the ready-made jobs, each a function of a DataFrame (or of a table folder);
* ``streaming`` -- Structured Streaming feeds and the trending-hashtag reports.
"""

__all__ = ["sources", "functions", "operators", "models", "plans", "streaming"]

"""Model fitting on ``pyspark.ml``: clustering, topic models and classifier tuning."""

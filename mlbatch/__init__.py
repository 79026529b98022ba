"""Batch machine-learning analytics on Spark DataFrames.

Three workflows are built from small DataFrame operators:

* fuel economy regression (typing, correlation, repeatable split, scaling, ridge fit, R²/RMSE),
* car-specification segmentation (encoding, scaling, k-means, cluster sizes and cost),
* post sentiment classification (labelling, tokens, hashed term counts, IDF, random forest,
  cross-validated parameter search, confusion counts and accuracy).

Every operator takes and returns DataFrames; table rows stay inside Spark.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

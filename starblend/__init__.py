"""starblend: rating prediction and model ensembles on Spark DataFrames.

The package loads user-movie ratings, validates and samples them, splits them
repeatably, fits matrix-factorisation models with ``pyspark.ml``, keeps fold
models as an ensemble ("factor bank"), combines member predictions by linear
blending, trimmed mean, median or bucket vote, and reports accuracy and
cold-start coverage as tables.

Subpackages:

- ``sources``: table loading, raw rating-file parsing, persistence.
- ``functions``: Column-to-Column expressions (dot products, combiners).
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: complete jobs, each taking ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming jobs over the rating feed.
"""

__version__ = "0.1.0"

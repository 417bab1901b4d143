"""revlens: Spark-native analytics for a beauty catalogue and its customer reviews.

The package is a set of plain functions that take and return Spark DataFrames:

* ``sources``    reading and writing tables, CSV shards and stored corpora/models
* ``functions``  column expressions (bins, rounding, date parsing, text cleaning)
                 and the distribution tails used for p-values
* ``operators``  cleaning, profiling, hypothesis tests, text analysis, topic
                 models, segmentation and recommendation
* ``streaming``  Structured Streaming jobs that keep derived tables current
* ``plans``      ready-made jobs of the form ``job(spark, data_dir)`` that read
                 the named input tables and compose the operators
"""

__version__ = "0.1.0"

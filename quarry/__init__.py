"""quarry: batch data preparation and analytics on Apache Spark.

Readers and writers for logs, delimited text, JSON, XML, Avro, catalog tables,
wide-column cell tables and binary files; column profiling; validation and
cleansing with a reason for every rejected row; integration, aggregation and
normalisation; data reduction (sampling, histograms, PCA, SVD, k-means); and
text and machine-learning jobs (stop words, stemming, TF-IDF, Bloom filters,
title similarity, topic models, random forests).

Every operator is a plain function over DataFrames or Columns built from Spark
SQL and MLlib, so Catalyst plans the work and it runs on any cluster size.
Named jobs that read a folder of tables live in :mod:`quarry.plans`.
"""

__version__ = "0.1.0"

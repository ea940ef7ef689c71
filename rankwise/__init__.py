"""rankwise: train collaborative-filtering recommenders and evaluate them offline on Spark.

The package turns ratings (explicit stars or implicit interactions) into
alternating-least-squares factor models and measures them with MSE, MAE,
NDCG@k and Precision@k under three protocols:

* held-out: each user's own test items are ranked;
* catalog: every catalog item the user did not train on is ranked;
* supplied: the rows of another recommender's score table are ranked.

Every operator is a function from DataFrames to DataFrames, so the work stays
distributed from the input scan to the final report.

Sub-packages:

* ``functions``  column expressions (hash buckets, dot products, strict parsing)
* ``sources``    raw line readers, table loaders, factor-model storage
* ``operators``  preparation, training, scoring, ranking, metrics
* ``plans``      evaluation reports, experiments, recommendation jobs
* ``streaming``  Structured Streaming ingest, upsert and profiling
* ``jobs``       one entry point per named job, each taking a data folder
"""

__version__ = "0.1.1"

"""tablelearn: machine learning and graph analytics on Spark DataFrames.

Every operator takes DataFrames (or Columns) and returns DataFrames, so the
work stays inside Catalyst plans and runs on however many executors the
session has.  Fitting returns ``pyspark.ml`` models; only model-sized values
ever reach the Spark driver.

Sub-packages:

* ``sources``   -- readers that turn raw text lines, GraphML documents and
                   feeds into typed tables, with quarantine of bad input;
* ``functions`` -- Column expressions (keyed randomness, labels, scores);
* ``operators`` -- table operators: graph analytics, curves and metrics,
                   statistics, linear algebra, similarity, clustering,
                   classification, regression, genetic search, upserts;
* ``plans``     -- end-to-end jobs for each data set, with the parameters
                   the analyses were designed around;
* ``streaming`` -- Structured Streaming jobs over the flight feed.
"""

__version__ = "0.1.0"

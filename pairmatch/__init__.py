"""pairmatch: decide at catalog scale whether two marketplace listings are the same product.

The library is a set of DataFrame-in, DataFrame-out Spark jobs:

* ``sources``   -- declared schemas, catalog readers and writers, repair of text dumps;
* ``functions`` -- Column expressions (JSON maps, text cleaning, vectors, fuzzy matching);
* ``operators`` -- item preparation, skew-safe pair enrichment, similarities, fitted
  statistics (numeric attributes, TF-IDF, text encoders), exact random splits, metrics;
* ``plans``     -- end-to-end jobs that read the catalog tables from a folder and return
  (and where asked, write) their results;
* ``streaming`` -- incremental scoring of pair files as they arrive.

Everything runs on the JVM side of Spark except text encoding, which is an Arrow-batched
Python step applied once per distinct text.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

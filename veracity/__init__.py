"""veracity: Spark jobs for fake/real news classification at scale.

Subpackages:

* ``functions``: native column expressions (cleaning, labels, scores);
* ``operators``: DataFrame operators (corpus, splits, TF-IDF, embeddings,
  linear models, metrics, sketches, encoder batches);
* ``sources``: scans and sinks (CSV, word vectors, model tables, metrics);
* ``plans``: end-to-end jobs over a folder of landed tables;
* ``streaming``: Structured Streaming jobs over incoming scoring requests.
"""

__version__ = "0.1.0"

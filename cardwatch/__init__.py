"""Card-payment fraud detection on Spark.

Load raw transaction uploads into typed tables, compute calendar flags and
trailing 1-, 7- and 30-day customer and terminal features, train and version
a boosted-tree classifier, publish featurized transactions as messages and
score them in batch or as a stream, routing every transaction to a fraud,
normal or error output.
"""

__version__ = "0.1.0"

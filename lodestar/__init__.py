"""lodestar: batch and streaming text, graph and machine-learning jobs on Spark DataFrames.

The package is organised by layer:

* ``functions`` - column expressions (the line tokenizer, field splitting, host names).
* ``sources``   - readers and writers: landing-table parsers with quarantine, text
  part-file sinks, the text-model store and versioned tables.
* ``operators`` - DataFrame-in, DataFrame-out operators (grep, sort, word count,
  Naive Bayes, PageRank, connected components, k-means, ALS, sketches, profiles).
* ``plans``     - end-to-end jobs over a folder of landing tables, one function per job.
* ``streaming`` - Structured Streaming versions of the landing jobs.
"""

__version__ = "0.1.0"

"""feedlens: windowed analytics over social posts and text lines on Apache Spark.

The package is organised as plain DataFrame-to-DataFrame building blocks:

* ``feedlens.sources``    readers for the post feed, line feed, text files and term lists
* ``feedlens.functions``  column expressions (word splitting, tokens, baskets, time slots)
* ``feedlens.operators``  relational operators (delivery dedup, sliding windows, top-k,
                          itemset mining, graph iterations, sketches)
* ``feedlens.plans``      the jobs: each reads its tables from a data folder and returns
                          the result DataFrame
* ``feedlens.streaming``  Structured Streaming versions of the long-running jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

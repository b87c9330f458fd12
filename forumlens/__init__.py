"""forumlens: discussion-forum analytics on Apache Spark.

The library turns a crawl of a discussion forum into analyses:

* ``sources``   -- readers and writers for the stored tables, broker-layout
                   message tables, JSON feeds and append-only stores.
* ``functions`` -- column expressions for cleaning and tokenising post text
                   and for encoding and decoding post messages.
* ``operators`` -- DataFrame-to-DataFrame operators: page extraction, the
                   co-posting author graph, word statistics, join-year
                   cohorts and the relational user/topic/post model.
* ``plans``     -- end-to-end jobs composed from the operators
                   (ingestion, cleaning, the community report).
* ``streaming`` -- sliding-window counts and leaderboards that run on
                   batch tables and on Structured Streaming alike.

Every operator is a plain function from DataFrames to a DataFrame, so the
same code serves batch and streaming and Catalyst sees the whole plan.
"""

__version__ = "0.1.0"

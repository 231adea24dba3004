"""feedrank: personalised ranking from implicit feedback, as Spark DataFrame jobs.

The library turns raw visit logs into implicit ratings, fits and tunes
implicit-feedback ALS, publishes factor and score tables, evaluates ranking
quality by NDCG and re-ranks whole tables of search results for their users.

Sub-packages:

* ``functions`` - column expressions (id parsing, vector scores, metrics).
* ``sources``   - table readers with declared schemas and versioned sinks.
* ``operators`` - DataFrame-in, DataFrame-out building blocks.
* ``plans``     - complete jobs over a folder of tables, one per use case.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

"""tidemark: end-of-day market-risk and ESG compliance analytics on Spark.

The package loads landed vendor payloads (symbol lists and daily price
histories) into a three-table Parquet warehouse (asset dimension, daily bars,
governance audits), scores ESG assessments into risk tiers, computes a
trailing 30-row volatility of the close and reports the days on which an
asset was both volatile and poorly rated.

Layout:

* ``functions``  - Column expressions (scores, tiers, exact volatility test).
* ``operators``  - DataFrame-to-DataFrame building blocks (rolling window,
  revision folding, upserts, data-quality checks, asset gap filling).
* ``sources``    - Declared-schema readers for stored tables and landed
  payloads, and the warehouse (create, register, partition rewrite).
* ``plans``      - The jobs: the exception report and its analytics, the
  end-of-day loads, feed monitoring and governance analytics.
* ``streaming``  - Structured Streaming versions of the loads.
* ``jobs``       - One function per named job taking ``(spark, base_path)``.
"""

__version__ = "0.1.0"

"""Spark-native analytics for multi-seller order data.

The package lands daily order feeds, loads them into a star schema with
repeatable merges and quality gates, computes per-seller revenue KPIs and
revenue-drop anomalies, and serves the dashboard reports, all as Spark
DataFrame plans that scale with the data.

Layout:

* ``sources``   - typed readers for the input tables and the bronze JSON zone
* ``functions`` - reusable column expressions (casts, labels, payloads)
* ``operators`` - pure ``DataFrame -> DataFrame`` transforms
* ``plans``     - jobs that read and write lake tables, and query entry points
* ``streaming`` - Structured Streaming versions of the incremental loads
"""

__version__ = "0.1.0"

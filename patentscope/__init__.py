"""patentscope: batch analytics over granted-patent extracts, built on Spark.

Raw extracts (patents, inventor mentions, assignees, locations, CPC and WIPO
classifications) are cleaned into four curated tables -- ``patents``,
``inventors``, ``companies`` and the ``patent_relationships`` bridge -- and
ranked, trended and summarised with DataFrame operators that run unchanged
from a laptop to a large cluster.

Layout:

* ``sources``   -- readers for the raw extracts and writers for curated tables
                   and reports.
* ``functions`` -- column expressions (name cleaning, strict dates, exact
                   half-up percentages).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- end-to-end jobs: curation, refresh, reports, dashboard.
* ``streaming`` -- Structured Streaming versions of the running counts.
* ``queries``   -- every named query as ``fn(spark, data_dir) -> DataFrame``.
"""

__version__ = "0.1.0"

"""fieldmart: Spark jobs for a bird-survey, support-desk and social-feed warehouse.

The package turns raw survey archives, replicated operational tables and a social feed
into cleaned warehouse tables and dashboard datasets.  Every job is a plain function
from DataFrames to a DataFrame, so Catalyst sees one plan per job and can prune
columns, push filters into the Parquet scans and choose join strategies itself.

Subpackages:

* ``functions``  - column expressions (lenient casts, code labels, hashtags, geometry).
* ``operators``  - reusable relational operators (positional union, top-k, sampling,
  sessionisation, connected components, ...).
* ``sources``    - archives, CSV loading with quarantine, replication and the table store.
* ``plans``      - the warehouse models, dashboard reports, audits and analyses.
* ``streaming``  - Structured Streaming versions of the ingestion and counting jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

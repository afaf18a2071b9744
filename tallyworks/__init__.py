"""tallyworks: order cleaning and revenue reporting on Spark.

The library cleans raw customer and order records (null tokens, white space,
mixed date formats, duplicate customer records, missing amounts), joins the
orders to customers and the product catalog, and builds four reports:
monthly revenue, top customers with a churn flag, category performance and a
regional summary.  Everything is expressed with DataFrame operations and
built-in Spark SQL functions, so Catalyst plans it and nothing runs as Python
per row.

Sub-packages:

* ``functions``  -- Column -> Column expressions (text, dates, money).
* ``operators``  -- DataFrame -> DataFrame steps (cleaning, medians, quality
  audits, enrichment joins, reports, dashboard views).
* ``sources``    -- readers and writers (raw tables, CSV exports, reports).
* ``plans``      -- batch jobs and incremental merges that write tables.
* ``streaming``  -- Structured Streaming jobs over arriving order files.
"""

__version__ = "0.1.0"

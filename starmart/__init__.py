"""Spark jobs that turn delimited sales extracts into a star schema.

Subpackages:

* ``functions``: column rules (parsing, keys, text formats).
* ``sources``: reading extracts and deliveries, delimited text, snapshot
  tables, CSV export and SQL views.
* ``operators``: DataFrame-to-DataFrame steps (cleaning, joins, stage,
  star, data quality, merges, rankings, approximate measures, entity
  clusters).
* ``plans``: whole jobs over a folder of extracts (the warehouse run, reports,
  audits).
* ``streaming``: Structured Streaming versions of the sales load.
"""

"""pricebook: join item names to item prices and print ordered price lists, on Spark.

The package is organised as Spark users organise a pipeline:

* ``pricebook.functions``: column expressions (token parsing, routing, shards);
* ``pricebook.sources``: readers for the feed and the typed tables, text sinks;
* ``pricebook.operators``: DataFrame-to-DataFrame steps (records, joins,
  aggregates, labelling, ordering);
* ``pricebook.plans``: the reports, the end-to-end feed jobs and the feed
  audits, plus ``on_tables`` entry points that run each over a folder of
  Parquet tables;
* ``pricebook.streaming``: the reports kept current while feed files land.
"""

__version__ = "0.1.0"

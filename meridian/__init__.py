"""Spark-native analytics for text corpora, web-server access logs and taxi trips.

Subpackages:

* :mod:`meridian.functions` - column expressions (cleaning, time buckets, grid cells);
* :mod:`meridian.sources` - readers for text, logs, trips and tables, and SQL views;
* :mod:`meridian.operators` - ``DataFrame -> DataFrame`` building blocks;
* :mod:`meridian.plans` - end-to-end jobs over a folder of tables;
* :mod:`meridian.streaming` - the same jobs kept current over streams.
"""

"""Whole jobs built from the analyses: the one-scan report, the analysis
run over export files, the SQL view, station graphs, models, and
``velotrip.plans.jobs`` with one ``(spark, tables_dir)`` function per
named query."""

"""Clickstream and e-commerce analytics for an online shop, as PySpark DataFrame jobs.

``shoplens.jobs`` holds one ready-to-run ``(spark, root)`` job per report;
``shoplens.plans`` holds the parameterised analyses they call;
``shoplens.streaming`` keeps a few reports current as table files arrive.
"""

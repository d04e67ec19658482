"""Batch jobs and analyses.

Every plan is a function of ``(spark, source)`` that returns a DataFrame. The source is a data
folder, a table store, a database or a dict of DataFrames; see :mod:`binderlake.sources.tables`.
Plans that write output take a ``target``, which defaults to scratch space.

If a plan can be expressed in SQL, the equivalent query is stored next to the code as ``<plan>.sql``.
"""

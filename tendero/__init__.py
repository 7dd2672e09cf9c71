"""Retail point-of-sale analytics on Spark.

The package turns a wide, dirty sales history into a normalized model
(cities, customers, suppliers, branches, sellers, products, sales),
answers the shop's business questions over it, checks keys, domains and
references in bulk, and applies change feeds with an audit trail, in
batch or as Structured Streaming jobs.

Layout:

* ``schema``      declared table shapes and the legacy table's rules
* ``session``     session helpers and the shared work folder
* ``sources``     typed readers, the versioned model store
* ``functions``   column expressions shared by the jobs
* ``operators``   generic DataFrame building blocks
* ``plans``       the retail jobs built from those blocks
* ``streaming``   the streaming forms of the change jobs
"""

__all__ = ["schema", "session"]

"""Reports built on the marts: customers, campaigns, sales, baskets, logistics and audits.

Each module contains DataFrame transformations. The module of the same name in
``martwright.reports.jobs`` runs them on a source dataset.
"""

"""cargolake: a freight-shipment lakehouse on Apache Spark.

CSV drops are ingested exactly once into raw tables, cleaned and deduplicated
into a shipment fact with Type-1 customer, product and carrier dimensions, and
published as a wide shipment table with daily, customer, product and carrier
summaries and headline KPIs. Every step is a DataFrame transformation that
Catalyst plans and executes on the cluster.
"""

from cargolake.session import configure, work_root

__all__ = ["configure", "work_root"]

"""Customer identity resolution.

Customers who register again get a new id but keep their card or person id. Ids linked by those identifiers,
directly or transitively, form a cluster. The smallest id in a cluster is its master id.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from feedwright.environment import Environment
from feedwright.operators.changes import written_since
from feedwright.operators.components import (
    cluster_by_shared_values,
    with_component_root,
)
from feedwright.operators.joins import semi_join, with_group_count
from feedwright.periods import LAST_NIGHTLY_RUN
from feedwright.scratch import materialize
from feedwright.sinks.table import KeyedTable
from feedwright.sources import Sources

_IDENTIFIER_KEYS = ("kind", "identifier")


def extract_identifiers(customers: DataFrame) -> DataFrame:
    """Unpivot card numbers and person ids into rows. ``kind`` prevents a card from matching a person id."""
    unpivot_expr = "stack(2, 'card', string(nullif(loyalty_nbr, 0)), 'person', nullif(person_id, '')) AS (kind, identifier)"
    return customers.selectExpr("customer_eid", unpivot_expr).filter(
        "identifier IS NOT NULL"
    )


def identity_map(customers: DataFrame) -> DataFrame:
    """Map every customer id to its ``master_eid``."""
    roots = cluster_by_shared_values(
        extract_identifiers(customers), "customer_eid", _IDENTIFIER_KEYS
    )
    return with_component_root(
        customers.select("customer_eid").distinct(), roots, "customer_eid", "master_eid"
    )


def update_identity_map(
    identity_table: KeyedTable, existing: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Merge ``incoming`` customer rows into the stored map of the ``existing`` rows and return the changes.

    Each stored cluster is treated as a single node and linked only through identifiers in the incoming rows,
    so the graph is about the size of the incoming batch.
    """
    masters = identity_table.read().withColumnRenamed("master_eid", "old_master_eid")
    cluster = coalesce("old_master_eid", "customer_eid")
    incoming_identifiers = extract_identifiers(incoming)
    affected_identifiers = semi_join(
        extract_identifiers(existing), incoming_identifiers, _IDENTIFIER_KEYS
    ).unionByName(incoming_identifiers)
    cluster_identifiers = affected_identifiers.join(
        masters, "customer_eid", "left"
    ).withColumn("cluster", cluster)
    roots = cluster_by_shared_values(cluster_identifiers, "cluster", _IDENTIFIER_KEYS)

    all_customers = masters.join(
        incoming.select("customer_eid").distinct(), "customer_eid", "full"
    )
    resolved = with_component_root(
        all_customers.withColumn("cluster", cluster), roots, "cluster", "new_master_eid"
    ).drop("cluster")
    changes = materialize(
        resolved.filter("NOT old_master_eid <=> new_master_eid"), "identity-changes"
    )
    identity_table.upsert(
        changes.selectExpr("customer_eid", "new_master_eid AS master_eid")
    )
    return changes


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return every customer id with its master id and cluster size."""
    masters = identity_map(Sources(spark, folder).customers())
    return with_group_count(masters, ["master_eid"], "cluster_size").select(
        *masters.columns, "cluster_size"
    )


def identity_cluster_update(
    spark: SparkSession,
    folder: str,
    run_time: datetime = LAST_NIGHTLY_RUN,
    environment: Environment | None = None,
) -> DataFrame:
    """Merge customer rows written at or after ``run_time`` into the stored map and return ids with a new master.

    If no map is stored yet, it is first built from the earlier rows.
    """
    environment = environment or Environment.scratch(spark)
    customers = Sources(spark, folder).customers()
    is_new = written_since("update_dt_tm", run_time).eqNullSafe(True)
    identity_table = KeyedTable(
        spark, environment.path("tables", "identity_map"), ["customer_eid"]
    )
    if identity_table.latest() is None:
        identity_table.replace(identity_map(customers.filter(~is_new)))
    return update_identity_map(
        identity_table, customers.filter(~is_new), customers.filter(is_new)
    )

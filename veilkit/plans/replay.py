"""Replay all access documents of every project, as if each had been configured in turn.

Whether a document can be applied doesn't depend on those before it, so all of
them are resolved at once; a document's plan is then what differs between its
statements and those of the last one applied before it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veilkit.operators import access as A
from veilkit.session import checkpoint_root
from veilkit.sources import catalog as C
from veilkit.sources.documents import parse_access_documents
from veilkit.sources.tables import Tables

DOCUMENT = ["doc_id", "project_name", "submitted_at"]


@dataclass
class Replay:
    applied: DataFrame
    skipped: DataFrame
    versions: DataFrame


def replay_versions(t: Tables) -> Replay:
    """The access that each document gives, and the documents that can't be applied.

    ``applied`` numbers each project's documents in the order of submission;
    ``versions`` has their rows in the form of access snapshots, with the
    document's id; ``skipped`` has the others with the reason.
    """
    checkpoint_root(t.spark)
    nodes = C.match_paths(C.eligible_nodes(t.manifest_nodes))
    identities, objects = C.existing_identities(t.db_identities), C.catalog_objects(t.db_objects)
    docs = (t.access_docs.select(*DOCUMENT).dropDuplicates(["doc_id"])
            .join(t.manifest_nodes.select("project_name").distinct(), "project_name", "left_semi"))
    flat, quarantine = parse_access_documents(t.access_docs)

    def by_document(rows: DataFrame) -> DataFrame:
        """Each document takes the place of a project, so that all are resolved in one join."""
        return rows.withColumn("project_name", F.col("doc_id").cast("string")).drop("doc_id", "submitted_at")

    flat = flat.checkpoint(eager=True)
    used = docs.select("doc_id", "project_name").join(nodes.select("project_name", "database_name").distinct(), "project_name")
    unknown = (flat.select("doc_id", "database_name", *C.IDENTITY_KEY).distinct()
               .join(used.select("doc_id", "database_name"), ["doc_id", "database_name"], "left_semi")
               .join(identities, C.IDENTITY_KEY, "left_anti")
               .groupBy("doc_id").agg(F.array_join(F.array_sort(F.collect_set(F.concat_ws(":", *C.IDENTITY_KEY))), ", ").alias("names"))
               .select("doc_id", F.concat(F.lit("unknown identities: "), "names").alias("reason")))
    skipped = docs.join(quarantine.select("doc_id", "reason").unionByName(unknown), "doc_id").select(*DOCUMENT, "reason").checkpoint(eager=True)
    order = Window.partitionBy("project_name").orderBy("submitted_at", "doc_id")
    applied = (docs.join(skipped.select("doc_id"), "doc_id", "left_anti")
               .withColumn("number", F.row_number().over(order)).checkpoint(eager=True))
    kept = applied.select("doc_id", "project_name")
    resolved = A.resolve_access(by_document(nodes.join(kept, "project_name")),
                                by_document(flat.join(kept.select("doc_id"), "doc_id", "left_semi")))
    rows = (A.with_statements(A.live_rows(resolved, objects, identities)).withColumn("doc_id", F.col("project_name").cast("bigint"))
            .drop("project_name", "rule_path").join(applied, "doc_id")
            .select("doc_id", "number", "project_name", "database_name", "schema_name", "model_name", "materialization",
                    *C.IDENTITY_KEY, "grants", "revokes", F.col("submitted_at").alias("created_timestamp")))
    return Replay(applied, skipped, rows)


def replay_plan(applied: DataFrame, versions: DataFrame) -> DataFrame:
    """What each applied document revoked and granted, against the version before it.

    Every statement's own versions are put in order: a grant is new where the
    version before lacks it, and a revoke is due in the version after the last
    one that carries it.
    """
    key = ["project_name", "database_name", "phase", "statement"]
    statements = versions.select("number", "project_name", "database_name", F.inline(A.tagged_statements(
        F.col("grants"), F.col("revokes")))).withColumnRenamed("kind", "phase").distinct()
    order = Window.partitionBy(*key).orderBy("number")
    steps = (statements.withColumn("before", F.lag("number").over(order)).withColumn("after", F.lead("number").over(order))
             .filter(((F.col("phase") == "grant") & ~F.col("before").eqNullSafe(F.col("number") - 1))
                     | ((F.col("phase") == "revoke") & ~F.col("after").eqNullSafe(F.col("number") + 1)))
             .withColumn("number", F.when(F.col("phase") == "grant", F.col("number")).otherwise(F.col("number") + 1)))
    return steps.join(applied, ["project_name", "number"]).select(*DOCUMENT, "database_name", "phase", "statement")

"""Ready-to-run jobs over a folder of governance tables.

Each job takes a SparkSession and the folder holding the input tables
(``manifest_nodes.parquet``, ``access_docs.parquet``, ...) and returns a
DataFrame. Jobs compose the operators of :mod:`veilkit.operators`,
:mod:`veilkit.sources` and :mod:`veilkit.plans`; nothing is collected to
the driver except small control lists (a principal's roles, committed
snapshot versions). Jobs that publish write under the shared folder named
by ``spark.checkpoint.dir`` unless given an explicit output folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilkit.functions import masks as MK
from veilkit.operators import access as A
from veilkit.operators import analytics as AN
from veilkit.operators import identities as I
from veilkit.operators import masking as M
from veilkit.operators import privileges as P
from veilkit.operators import protect as PR
from veilkit.operators import warehouse as W
from veilkit.plans import configure as CF
from veilkit.plans import replay as RP
from veilkit.session import checkpoint_root
from veilkit.sources import catalog as C
from veilkit.sources import documents as D
from veilkit.sources import snapshots as S
from veilkit.sources.tables import SCHEMAS, Tables

# Declared warehouse types of member_records text columns whose family is
# not plain text.
MEMBER_RECORD_FAMILIES = {
    "country_code": "char(2)",
    "call_time": "time",
    "call_time_tz": "timetz",
    "profile_json": "super",
}
MEMBER_RECORD_CLEAR = ("record_id", "ingested_at")

NODE_COLUMNS = ["project_name", "database_name", "schema_name", "model_name", "model_type",
                "materialization", "path"]

#: Names the folder that keeps published snapshots and masked copies.
PUBLISH_SETTING = "spark.veilkit.publish.dir"


def _nodes(t: Tables) -> DataFrame:
    return C.match_paths(C.eligible_nodes(t.manifest_nodes))


def _valid_rules(t: Tables) -> DataFrame:
    return D.current_valid_rules(t.access_docs)


def _publish_folder(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Default store of published output, one per input folder.

    It lies under the folder that ``spark.veilkit.publish.dir`` names, or else
    under the shared checkpoint folder, which operators may purge.
    """
    shared = spark.conf.get(PUBLISH_SETTING, None) or checkpoint_root(spark)
    folder = f"{shared.rstrip('/')}/veilkit/{name}"
    if root is not None:
        folder += "/" + hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return folder


def _newest_submission(docs: DataFrame) -> dt.datetime | None:
    """Time of the newest document: the default stamp of a published version.

    Stamping with the input's own newest time makes a re-run over the same
    documents publish the same version again, which readers see once.
    """
    return docs.agg(F.max("submitted_at")).first()[0]


def _next_version(t: Tables, versions: DataFrame | None) -> dt.datetime | None:
    """A second after the newest document and the newest version known, so that it is the latest."""
    times = [_newest_submission(t.access_docs)] + [
        s.agg(F.max("created_timestamp")).first()[0] for s in (t.grant_snapshots, versions) if s is not None]
    newest = max((x for x in times if x is not None), default=None)
    return None if newest is None else newest.replace(microsecond=0) + dt.timedelta(seconds=1)


def _published(spark: SparkSession, t: Tables, folder: str | None) -> tuple[DataFrame | None, DataFrame | None]:
    """The latest access snapshots that configure runs stored in ``folder``, and all their versions."""
    if folder is None:
        return None, None
    base = f"{folder.rstrip('/')}/access"
    versions = S.latest_versions(S.read_versions(spark, base))
    return S.read_rows(spark, base, t.grant_snapshots.schema, versions), versions


# ---------------------------------------------------------------- sources

def ingest_manifest_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Each project's governable nodes with normalised paths."""
    return C.eligible_nodes(Tables(spark, root).manifest_nodes).select(*NODE_COLUMNS)


def node_match_paths(spark: SparkSession, root: str) -> DataFrame:
    """Folder-style path each node is matched against."""
    return _nodes(Tables(spark, root)).select(
        "project_name", "database_name", "schema_name", "model_name", "model_type", "match_path")


def catalog_objects(spark: SparkSession, root: str) -> DataFrame:
    return C.catalog_objects(Tables(spark, root).db_objects)


def flatten_access_docs(spark: SparkSession, root: str) -> DataFrame:
    """Rules of every valid access document; invalid ones are quarantined."""
    flat, _ = D.parse_access_documents(Tables(spark, root).access_docs)
    return flat


def access_doc_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Invalid access documents with the reasons they were rejected."""
    _, quarantine = D.parse_access_documents(Tables(spark, root).access_docs)
    return quarantine


def flatten_masking_docs(spark: SparkSession, root: str) -> DataFrame:
    return D.flatten_masking_documents(Tables(spark, root).masking_docs)


def validate_masking_docs(spark: SparkSession, root: str) -> DataFrame:
    """Malformed masking documents, and which document of each project is current."""
    return D.check_masking_documents(Tables(spark, root).masking_docs)


def current_attachments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.current_attachments(t.attached_masks, C.eligible_nodes(t.manifest_nodes))


def orphan_attachments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.orphan_attachments(t.attached_masks, C.eligible_nodes(t.manifest_nodes))


def latest_grant_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return P.latest_snapshot(Tables(spark, root).grant_snapshots)


# ----------------------------------------------------------------- access

def rules_for_database(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.rules_for_database(C.eligible_nodes(t.manifest_nodes), _valid_rules(t))


def resolve_access(spark: SparkSession, root: str) -> DataFrame:
    """Deepest matching rule per governed node and configured identity."""
    t = Tables(spark, root)
    return A.resolve_access(_nodes(t), _valid_rules(t))


def access_matrix(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.access_matrix(_nodes(t), _valid_rules(t))


def expand_grants(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.expand_grants(A.resolve_access(_nodes(t), _valid_rules(t)))


def expand_revokes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.expand_revokes(A.resolve_access(_nodes(t), _valid_rules(t)))


def live_access_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.live_rows(A.access_matrix(_nodes(t), _valid_rules(t)),
                       C.catalog_objects(t.db_objects), C.existing_identities(t.db_identities))


def distinct_privileges(spark: SparkSession, root: str) -> DataFrame:
    return A.distinct_privileges(live_access_rows(spark, root))


def unknown_identities(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.unknown_identities(_valid_rules(t), C.eligible_nodes(t.manifest_nodes),
                                t.db_identities)


def _new_and_previous(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, root)
    new = distinct_privileges(spark, root)
    previous = P.previous_statements(t.grant_snapshots, C.catalog_objects(t.db_objects),
                                     C.existing_identities(t.db_identities))
    return new, previous


def grants_to_add(spark: SparkSession, root: str) -> DataFrame:
    return A.grants_to_add(*_new_and_previous(spark, root))


def revokes_to_apply(spark: SparkSession, root: str) -> DataFrame:
    return A.revokes_to_apply(*_new_and_previous(spark, root))


def shadowed_access_rules(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.shadowed_rules(_nodes(t), _valid_rules(t))


# ------------------------------------------------------------ identities

def role_closure(spark: SparkSession, root: str) -> DataFrame:
    return I.role_closure(Tables(spark, root).role_members)


def identity_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    return I.identity_name_collisions(Tables(spark, root).db_identities)


# -------------------------------------------------------------- snapshots

def _users(t: Tables) -> DataFrame:
    return (t.db_identities.filter(F.col("identity_type") == "user")
            .select(F.col("identity_name").alias("user_name")).distinct())


def _grantees(t: Tables) -> DataFrame:
    return P.grantees_of(_users(t), I.role_closure(t.role_members))


def effective_user_privileges(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.effective_user_privileges(P.privileges_in_force(t.grant_snapshots), _grantees(t))


def unused_privileges(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.unused_privileges(P.privileges_in_force(t.grant_snapshots), _grantees(t), t.access_log)


def authorize_access_log(spark: SparkSession, root: str, keep: list[str] | None = None) -> DataFrame:
    """Allow or deny every logged request from published grants and memberships."""
    t = Tables(spark, root)
    return P.authorize(t.access_log, P.privileges_in_force(t.grant_snapshots),
                       I.role_closure(t.role_members), keep)


def denied_requests_by_table_daily(spark: SparkSession, root: str) -> DataFrame:
    return P.denied_by_table_daily(authorize_access_log(spark, root, [P.PART]))


def replay_configured_grants(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.replay_grants(t.grant_snapshots, C.catalog_objects(t.db_objects),
                           C.existing_identities(t.db_identities))


def dangling_snapshot_grants(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.dangling_grants(t.grant_snapshots, C.catalog_objects(t.db_objects),
                             C.existing_identities(t.db_identities))


def restore_grants_after_build(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.restore_grants(t.build_runs, t.grant_snapshots, C.existing_identities(t.db_identities))


def access_level_changes(spark: SparkSession, root: str) -> DataFrame:
    """Published access level against the newly resolved one, where they differ."""
    t = Tables(spark, root)
    return P.access_level_changes(P.snapshot_levels(t.grant_snapshots),
                                  A.resolve_access(_nodes(t), _valid_rules(t)))


def identity_blast_radius(spark: SparkSession, root: str) -> DataFrame:
    return P.identity_blast_radius(Tables(spark, root).grant_snapshots)


def snapshot_version_diff(spark: SparkSession, root: str) -> DataFrame:
    return P.snapshot_version_diff(Tables(spark, root).grant_snapshots)


# ---------------------------------------------------------------- masking

def _config_rows(t: Tables) -> DataFrame:
    return M.masking_config_rows(C.eligible_nodes(t.manifest_nodes),
                                 D.masking_entries(D.current_masking_documents(t.masking_docs)))


def masking_config_rows(spark: SparkSession, root: str) -> DataFrame:
    return _config_rows(Tables(spark, root))


def masked_columns(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.masked_columns(_config_rows(t), C.catalog_objects(t.db_objects))


def desired_attachments(spark: SparkSession, root: str) -> DataFrame:
    return M.desired_attachments(masked_columns(spark, root))


def policies_to_detach(spark: SparkSession, root: str) -> DataFrame:
    return M.policies_to_detach(current_attachments(spark, root),
                                desired_attachments(spark, root))


def policies_to_attach(spark: SparkSession, root: str) -> DataFrame:
    return M.policies_to_attach(desired_attachments(spark, root),
                                current_attachments(spark, root))


def unknown_grantees(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.unknown_grantees(policies_to_attach(spark, root), t.db_identities)


def classify_column_types(spark: SparkSession, root: str) -> DataFrame:
    return M.classify_column_types(Tables(spark, root).db_columns)


def bind_attachments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.bind_attachments(policies_to_attach(spark, root), t.db_columns)


def unmaskable_columns(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.unmaskable_columns(policies_to_attach(spark, root), t.db_columns)


def missing_policies(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.missing_policies(t.manifest_nodes.select("project_name"), t.attached_masks)


def tables_with_attachments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.tables_with_attachments(t.db_objects, t.attached_masks)


def needs_remask(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.needs_remask(t.build_runs, C.eligible_nodes(t.manifest_nodes),
                          M.tables_with_attachments(t.db_objects, t.attached_masks))


def reapply_masks_after_build(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.reapply_masks(t.build_runs, C.eligible_nodes(t.manifest_nodes), _config_rows(t),
                           t.db_columns, t.db_identities,
                           M.tables_with_attachments(t.db_objects, t.attached_masks))


def masking_gap_after_build(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.masking_gap(t.build_runs, C.eligible_nodes(t.manifest_nodes), _config_rows(t),
                         M.tables_with_attachments(t.db_objects, t.attached_masks))


def mask_coverage_by_project(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.mask_coverage(t.manifest_nodes, C.eligible_nodes(t.manifest_nodes),
                           masked_columns(spark, root), t.db_columns,
                           current_attachments(spark, root))


def policy_family_mismatch(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.policy_family_mismatch(current_attachments(spark, root), t.db_columns)


def effective_policies(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return PR.effective_policies(PR.attachment_columns(t.attached_masks),
                                 I.role_closure(t.role_members), _users(t))


def unintended_clear_readers(spark: SparkSession, root: str) -> DataFrame:
    """Users who read configured columns in clear though no document lists them."""
    t = Tables(spark, root)
    closure = I.role_closure(t.role_members)
    reading = P.privileges_in_force(t.grant_snapshots).filter("privilege in ('SELECT', 'ALL')")
    readers = P.effective_user_privileges(reading, P.grantees_of(_users(t), closure))
    return PR.unintended_clear_readers(masked_columns(spark, root), PR.attachment_columns(t.attached_masks), readers, closure)


def masking_policy_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per masking policy, how many column reads it masked or left clear."""
    t = Tables(spark, root)
    return AN.masking_policy_usage(t.access_log, PR.attachment_columns(t.attached_masks),
                                   I.role_closure(t.role_members))


# ------------------------------------------------------------------ plans

def withheld_projects(spark: SparkSession, root: str) -> DataFrame:
    """Projects the configure run withholds, one row per half and reason."""
    return CF.plan_project(Tables(spark, root)).withheld.select(
        "project_name", "half", "reason")


def configure_access(spark: SparkSession, root: str, publish_to: str | None = None,
                     as_of: dt.datetime | str | None = None,
                     published_in: str | None = None) -> DataFrame:
    """Revokes, then grants, per passing project; publishes the new matrix.

    With ``published_in``, the folder that earlier runs published to, the
    plan starts from what they left, so a second run plans nothing.
    """
    t = Tables(spark, root)
    before, versions = _published(spark, t, published_in)
    result = CF.plan_access(t, before, versions)
    _publish_access(spark, result, publish_to or _publish_folder(spark, "access_snapshots", root),
                    as_of if as_of is not None else _next_version(t, versions), CF.run_report(t, result.findings))
    return result.plan


def configure_masking(spark: SparkSession, root: str, publish_to: str | None = None,
                      as_of: dt.datetime | str | None = None) -> DataFrame:
    """Detachments, then attachments, per passing project; publishes the config."""
    t = Tables(spark, root)
    result = CF.plan_masking(t)
    _publish_masking(spark, result,
                     publish_to or _publish_folder(spark, "masking_snapshots", root),
                     as_of if as_of is not None else _newest_submission(t.masking_docs),
                     CF.run_report(t, result.findings))
    return result.plan


def configure_project(spark: SparkSession, root: str, publish_to: str | None = None,
                      as_of: dt.datetime | str | None = None,
                      published_in: str | None = None) -> DataFrame:
    """Both plans in apply order; both halves validate before either publishes.

    ``published_in`` is as for :func:`configure_access`.
    """
    return _configure(spark, root, publish_to, as_of, published_in).plan


def configure_run_report(spark: SparkSession, root: str, publish_to: str | None = None,
                         as_of: dt.datetime | str | None = None,
                         published_in: str | None = None) -> DataFrame:
    """What stops projects in a configure run, and what it skips or must create first.

    Runs :func:`configure_project` and returns the report that it stored with
    the version it published.
    """
    base = publish_to or _publish_folder(spark, "access_snapshots", root)
    _configure(spark, root, publish_to, as_of, published_in)
    return S.read_beside(spark, f"{base.rstrip('/')}/access", "reports", REPORT_SCHEMA)


REPORT_SCHEMA = "project_name string, finding string, subject string, blocking boolean"


def replay_access_history(spark: SparkSession, root: str, publish_to: str | None = None) -> DataFrame:
    """Which access document gave or withdrew each privilege, had each been configured in turn.

    The access that every document gives, and the documents skipped with the
    reason, are stored in a new folder under ``publish_to``; the plans come
    from what was stored.
    """
    t = Tables(spark, root)
    replay = RP.replay_versions(t)
    base = (publish_to or _publish_folder(spark, "access_replays", root)).rstrip("/")
    folder = f"{base}/{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}"
    replay.skipped.write.parquet(f"{folder}/skipped")
    replay.versions.write.parquet(f"{folder}/versions")
    return RP.replay_plan(replay.applied, spark.read.schema(replay.versions.schema).parquet(f"{folder}/versions"))


def reconcile_warehouse_access(spark: SparkSession, root: str) -> DataFrame:
    """Revokes and grants that bring the warehouse back to the current access documents."""
    t = Tables(spark, root)
    state = CF.access_state(t)
    withheld = state.withheld().select("project_name")
    named = D.document_databases(t.access_docs).join(withheld, "project_name", "left_anti")
    tables = W.governed_tables(state.nodes, state.objects).join(named, ["project_name", "database_name"], "left_semi")
    wanted = A.expand_grants(state.live).join(withheld, "project_name", "left_anti")
    return W.reconcile(wanted, tables, W.held_privileges(t.db_grants), state.identities)


def grant_drift_vs_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Published grants that the warehouse lacks, and grants on governed tables that nobody published."""
    t = Tables(spark, root)
    return W.grant_drift(t.grant_snapshots, W.held_privileges(t.db_grants), C.catalog_objects(t.db_objects),
                         C.existing_identities(t.db_identities))


def draft_access_docs(spark: SparkSession, root: str, publish_to: str | None = None) -> DataFrame:
    """Folder rules that give everyone the access held now; stored as documents, with what no rule can express."""
    t = Tables(spark, root)
    nodes = M.existing_with_expected_kind(_nodes(t), C.catalog_objects(t.db_objects))
    levels = W.held_levels(nodes, W.held_privileges(t.db_grants), C.existing_identities(t.db_identities))
    base = (publish_to or _publish_folder(spark, "access_drafts", root)).rstrip("/")
    folder = f"{base}/{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}"
    rules = W.draft_rules(nodes, levels)
    rules.write.parquet(f"{folder}/rules")
    rules = spark.read.schema(rules.schema).parquet(f"{folder}/rules")
    W.draft_documents(rules).write.parquet(f"{folder}/documents")
    W.unexpressed_privileges(levels, rules).write.parquet(f"{folder}/unexpressed")
    return rules


def draft_masking_docs(spark: SparkSession, root: str, publish_to: str | None = None) -> DataFrame:
    """Masking rules that keep the masks attached now; stored as documents, with the attachments that they leave out."""
    t = Tables(spark, root)
    nodes = C.eligible_nodes(t.manifest_nodes)
    attached = C.current_attachments(t.attached_masks, nodes)
    base = (publish_to or _publish_folder(spark, "masking_drafts", root)).rstrip("/")
    folder = f"{base}/{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}"
    rules = M.draft_rules(attached, nodes, C.catalog_objects(t.db_objects))
    rules.write.parquet(f"{folder}/rules")
    rules = spark.read.schema(rules.schema).parquet(f"{folder}/rules")
    M.draft_documents(rules).write.parquet(f"{folder}/documents")
    (attached.join(rules, ["project_name", "model_name", "column_name"], "left_anti").select(*attached.columns).distinct()
     .write.parquet(f"{folder}/left_out"))
    return rules


def _configure(spark: SparkSession, root: str, publish_to: str | None, as_of: dt.datetime | str | None,
               published_in: str | None) -> CF.ProjectPlan:
    """Plan both halves, then publish the projects that pass, with one report of all."""
    t = Tables(spark, root)
    before, versions = _published(spark, t, published_in)
    result = CF.plan_project(t, before, versions)
    passing = result.access.passing_projects.join(result.withheld.select("project_name"), "project_name", "left_anti")
    report = CF.run_report(t, result.access.findings, result.masking.findings).checkpoint(eager=True)
    _publish_access(spark, replace(result.access, passing_projects=passing),
                    publish_to or _publish_folder(spark, "access_snapshots", root),
                    as_of if as_of is not None else _next_version(t, versions), report)
    _publish_masking(spark, replace(result.masking, passing_projects=passing),
                     publish_to or _publish_folder(spark, "masking_snapshots", root),
                     as_of if as_of is not None else _newest_submission(t.masking_docs), report)
    return result


def _stamp(as_of: dt.datetime | str | None) -> dt.datetime:
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    return S._as_datetime(as_of)


def _publish_access(spark: SparkSession, result: CF.AccessPlan, base: str,
                    as_of: dt.datetime | str | None, report: DataFrame) -> DataFrame:
    rows = result.matrix.join(result.passing_projects, "project_name", "left_semi")
    return S.publish_snapshot(rows, result.passing_projects, f"{base.rstrip('/')}/access",
                              _stamp(as_of), {"reports": report})


def _publish_masking(spark: SparkSession, result: CF.MaskingPlan, base: str,
                     as_of: dt.datetime | str | None, report: DataFrame) -> DataFrame:
    rows = result.config_rows.join(result.passing_projects, "project_name", "left_semi")
    return S.publish_snapshot(rows, result.passing_projects, f"{base.rstrip('/')}/masking",
                              _stamp(as_of), {"reports": report})


ACCESS_SNAPSHOT_COLUMNS = ["project_name", "database_name", "schema_name", "model_name",
                           "materialization", "identity_type", "identity_name", "grants",
                           "revokes", "created_timestamp"]
MASKING_SNAPSHOT_COLUMNS = ["project_name", "database_name", "schema_name", "model_name",
                            "materialization", "masking_config", "created_timestamp"]


def publish_access_snapshot(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None,
                            publish_to: str | None = None) -> DataFrame:
    """Write every project's resolved access matrix as version ``as_of``.

    Projects without a valid current document publish an empty version.
    Without ``as_of`` the version is stamped with the newest document's
    submission time, so re-running over the same inputs republishes the
    same version.
    """
    t = Tables(spark, root)
    matrix = A.access_matrix(_nodes(t), _valid_rules(t)).drop("access_level")
    projects = t.manifest_nodes.select("project_name").distinct()
    base = publish_to or _publish_folder(spark, "access_snapshots", root)
    stamp = _stamp(as_of if as_of is not None else _newest_submission(t.access_docs))
    return S.publish_snapshot(matrix, projects, f"{base.rstrip('/')}/access",
                              stamp).select(*ACCESS_SNAPSHOT_COLUMNS)


def publish_masking_snapshot(spark: SparkSession, root: str,
                             as_of: dt.datetime | str | None = None,
                             publish_to: str | None = None) -> DataFrame:
    """Write every project's masking configuration rows as version ``as_of``.

    Without ``as_of`` the newest masking document's submission time is used.
    """
    t = Tables(spark, root)
    projects = t.manifest_nodes.select("project_name").distinct()
    base = publish_to or _publish_folder(spark, "masking_snapshots", root)
    stamp = _stamp(as_of if as_of is not None else _newest_submission(t.masking_docs))
    return S.publish_snapshot(_config_rows(t), projects, f"{base.rstrip('/')}/masking",
                              stamp).select(*MASKING_SNAPSHOT_COLUMNS)


# --------------------------------------------------------- masking values

def _member_mask(df: DataFrame, columns) -> DataFrame:
    return PR.mask_table(df, columns, MEMBER_RECORD_FAMILIES)


def mask_varchar_digest(spark: SparkSession, root: str) -> DataFrame:
    r = Tables(spark, root).member_records
    return r.select("record_id", MK.mask_varchar(F.col("email")).alias("email"),
                    MK.mask_varchar(F.col("full_name")).alias("full_name"))


def mask_char_constant(spark: SparkSession, root: str) -> DataFrame:
    r = Tables(spark, root).member_records
    return r.select("record_id", MK.mask_char(F.col("country_code"), 2).alias("country_code"))


def mask_int_hash(spark: SparkSession, root: str) -> DataFrame:
    r = Tables(spark, root).member_records
    return r.select("record_id", MK.mask_int(F.col("loyalty_points")).alias("loyalty_points"))


def mask_bigint_hash(spark: SparkSession, root: str) -> DataFrame:
    r = Tables(spark, root).member_records
    return r.select("record_id", MK.mask_bigint(F.col("account_no")).alias("account_no"))


CONSTANT_MASKED = ["age", "balance", "risk_score", "lifetime_value", "is_vip", "birth_date",
                   "signed_up_at", "last_login_at", "call_time", "call_time_tz", "profile_json"]


def mask_constant_families(spark: SparkSession, root: str) -> DataFrame:
    r = Tables(spark, root).member_records.select("record_id", *CONSTANT_MASKED)
    return _member_mask(r, CONSTANT_MASKED)


def masked_member_records(records: DataFrame) -> DataFrame:
    """member_records with every sensitive column replaced by its family's mask."""
    sensitive = [c for c in records.columns if c not in MEMBER_RECORD_CLEAR]
    return _member_mask(records, sensitive)


def publish_masked_copy(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write a masked copy of member_records and return it read back.

    The returned DataFrame reads the written files, so it has no lineage
    back to the raw table: nothing downstream can reach raw values.
    """
    records = Tables(spark, root).member_records
    folder = output or f"{_publish_folder(spark, 'masked_copies', root)}/member_records/" \
                       f"{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}"
    masked_member_records(records).write.mode("errorifexists").parquet(folder)
    return spark.read.schema(SCHEMAS["member_records"]).parquet(folder)


# -------------------------------------------------------------- analytics

def distinct_readers_per_table_approx(spark: SparkSession, root: str) -> DataFrame:
    return AN.distinct_readers(Tables(spark, root).access_log)


def heavy_hitter_users_approx(spark: SparkSession, root: str) -> DataFrame:
    return AN.heavy_hitters(Tables(spark, root).access_log)


def access_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return AN.access_anomaly_scores(t.access_log, I.role_closure(t.role_members))


def suggest_mask_columns(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    nodes = C.eligible_nodes(t.manifest_nodes)
    return AN.suggest_mask_columns(t.db_columns, nodes, masked_columns(spark, root),
                                   C.catalog_objects(t.db_objects))


def config_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return AN.config_table_drift(Tables(spark, root).db_columns)

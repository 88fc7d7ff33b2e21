"""The configure run for many projects at once.

Access: resolve the current access document against the manifest, keep
live rows, and diff the statements with the last published snapshot:
revokes first, then grants. Masking: diff desired attachments with those
present in the warehouse: detachments first, then attachments. A project
that fails validation (invalid current access document, configured
identity missing, unknown masking grantee) is withheld from both halves and
reported with its reasons; other projects are unaffected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilkit.operators import access as A
from veilkit.operators import masking as M
from veilkit.operators.privileges import previous_statements
from veilkit.session import checkpoint_root
from veilkit.sources import catalog as C
from veilkit.sources.documents import (
    latest_document,
    check_masking_documents,
    current_masking_documents,
    masking_entries,
    parse_access_documents,
)
from veilkit.sources.tables import Tables

PLAN_KEY = ["project_name", "database_name", "statement"]


@dataclass
class AccessState:
    """What the projects' current access documents ask for, and what is wrong with them."""

    nodes: DataFrame
    identities: DataFrame
    objects: DataFrame
    projects: DataFrame
    rules: DataFrame
    invalid: DataFrame
    unknown: DataFrame
    resolution: DataFrame
    live: DataFrame

    def withheld(self) -> DataFrame:
        """Projects that can't be configured, with the reasons."""
        invalid = self.invalid.select("project_name", F.concat(
            F.lit("invalid current access document: "), F.col("reason")).alias("reason"))
        unknown = self.unknown.select("project_name", F.concat(
            F.lit("unknown "), F.col("identity_type"), F.lit(" '"), F.col("identity_name"),
            F.lit("' in database "), F.col("database_name")).alias("reason"))
        return _reasons(invalid, unknown)


@dataclass
class AccessPlan:
    plan: DataFrame
    withheld: DataFrame
    matrix: DataFrame
    passing_projects: DataFrame
    findings: DataFrame


@dataclass
class MaskingPlan:
    plan: DataFrame
    withheld: DataFrame
    unmaskable: DataFrame
    missing_policies: DataFrame
    config_rows: DataFrame
    passing_projects: DataFrame
    findings: DataFrame


@dataclass
class ProjectPlan:
    plan: DataFrame
    withheld: DataFrame
    access: AccessPlan
    masking: MaskingPlan


def _reasons(*frames: DataFrame) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def _shared(df: DataFrame) -> DataFrame:
    """Compute an intermediate that several outputs of one plan read.

    The plan, its reports and the published snapshot all read these, so they
    are written to the shared folder once per run. Nothing stays in memory
    afterwards, and a lost executor repeats none of them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def governed_nodes(t: Tables) -> DataFrame:
    """The eligible nodes with their match paths, computed once for both halves."""
    return _shared(C.match_paths(C.eligible_nodes(t.manifest_nodes)))


def access_state(t: Tables, nodes: DataFrame | None = None) -> AccessState:
    """Resolve every project's current access document against its nodes and the warehouse."""
    nodes = governed_nodes(t) if nodes is None else nodes
    identities = C.existing_identities(t.db_identities)
    objects = C.catalog_objects(t.db_objects)
    projects = t.manifest_nodes.select("project_name").distinct()

    flat, quarantine = parse_access_documents(t.access_docs)
    current = latest_document(t.access_docs.select("project_name", "doc_id", "submitted_at"))
    invalid = current.join(quarantine.select("doc_id", "reason"), "doc_id")
    rules = _shared(flat.join(current.select("doc_id"), "doc_id", "left_semi"))
    unknown = A.unknown_identities(rules, nodes, identities)
    resolution = _shared(A.resolve_access(nodes, rules))
    live = A.live_rows(resolution, objects, identities)
    return AccessState(nodes, identities, objects, projects, rules, invalid, unknown, resolution, live)


def plan_access(t: Tables, published: DataFrame | None = None, versions: DataFrame | None = None,
                nodes: DataFrame | None = None) -> AccessPlan:
    """Revokes then grants per project, from its current access document.

    ``published`` has snapshots that earlier runs stored; with those of
    ``grant_snapshots`` they tell the previous state. ``versions`` lists the
    stored versions, as one may have emptied a project.
    """
    snapshots = t.grant_snapshots
    if published is not None:
        snapshots = snapshots.unionByName(published.select(*snapshots.columns))
    state = access_state(t, nodes)
    projects, withheld = state.projects, _shared(state.withheld())
    new = _shared(A.distinct_privileges(A.with_statements(state.live)))
    previous = _shared(previous_statements(snapshots, state.objects, state.identities, versions))

    def side(df: DataFrame, kind: str) -> DataFrame:
        return df.filter(F.col("kind") == kind).select(*PLAN_KEY)

    revokes = (A.statements_to_add(side(previous, "revoke"), side(new, "revoke"))
               .withColumn("phase", F.lit("revoke")))
    grants = (A.statements_to_add(side(new, "grant"), side(previous, "grant"))
              .withColumn("phase", F.lit("grant")))
    plan = (revokes.unionByName(grants)
            .join(projects, "project_name", "left_semi")
            .join(withheld.select("project_name"), "project_name", "left_anti")
            .select("project_name", "database_name", "phase", "statement"))
    passing = projects.join(withheld.select("project_name"), "project_name", "left_anti")
    matrix = A.access_matrix(state.nodes, state.rules, state.resolution)
    findings = (_finding(state.invalid, "invalid_access_document", F.col("doc_id").cast("string"))
                .unionByName(_finding(state.unknown, "unknown_identity", F.concat_ws(":", "identity_type", "identity_name"))))
    return AccessPlan(plan, withheld, matrix, passing, findings)


def _finding(rows: DataFrame, finding: str, subject: Column, blocking: bool = True) -> DataFrame:
    return rows.select("project_name", F.lit(finding).alias("finding"), subject.alias("subject"),
                       F.lit(blocking).alias("blocking"))


def masking_statement(phase: Column, policy: Column, schema: Column, model: Column,
                      column: Column, grantee_type: Column, grantee: Column,
                      priority: Column) -> Column:
    """``DETACH ... FROM G;`` or ``ATTACH ... TO G PRIORITY n;`` (PUBLIC has no priority)."""
    target = (F.when(grantee_type == "public", F.lit("PUBLIC"))
              .when(grantee_type == "role", F.concat(F.lit('ROLE "'), grantee, F.lit('"')))
              .otherwise(F.concat(F.lit('"'), grantee, F.lit('"'))))
    on = F.concat(F.lit(" ON "), schema, F.lit("."), model, F.lit(' ("'), column, F.lit('")'))
    detach = F.concat(F.lit("DETACH MASKING POLICY "), policy, on, F.lit(" FROM "), target,
                      F.lit(";"))
    attach = F.concat(
        F.lit("ATTACH MASKING POLICY "), policy, on, F.lit(" TO "), target,
        F.when(grantee_type == "public", F.lit(""))
        .otherwise(F.concat(F.lit(" PRIORITY "), priority.cast("string"))),
        F.lit(";"))
    return F.when(phase == "detach", detach).otherwise(attach)


def kind_mismatched_tables(nodes: DataFrame, objects: DataFrame) -> DataFrame:
    """Node tables whose object exists, but only with the unexpected kind."""
    expected = nodes.select(*C.NODE_KEY, C.expected_kind(F.col("materialization")).alias("_kind"))
    kinds = objects.groupBy(*C.OBJECT_KEY).agg(F.collect_set("object_kind").alias("_kinds"))
    return (expected.join(kinds, C.OBJECT_KEY)
            .filter(~F.array_contains("_kinds", F.col("_kind")))
            .select(*C.NODE_KEY).distinct())


def plan_masking(t: Tables, nodes: DataFrame | None = None) -> MaskingPlan:
    """Detachments then attachments per project, from its current masking document."""
    nodes = governed_nodes(t) if nodes is None else nodes
    identities = C.existing_identities(t.db_identities)
    objects = C.catalog_objects(t.db_objects)
    projects = t.manifest_nodes.select("project_name").distinct()

    config_rows = _shared(M.masking_config_rows(nodes, masking_entries(current_masking_documents(t.masking_docs))))
    desired = _shared(M.desired_attachments(M.masked_columns(config_rows, objects)))
    current = _shared(C.current_attachments(t.attached_masks, nodes))
    to_attach = _shared(M.policies_to_attach(desired, current))
    unknown_grantees = M.unknown_grantees(to_attach, identities)
    unknown = (unknown_grantees.select("project_name", F.concat(
                   F.lit("unknown masking grantee "), F.col("grantee_type"), F.lit(" '"),
                   F.col("grantee"), F.lit("'")).alias("reason")))
    malformed_docs = _shared(check_masking_documents(t.masking_docs).filter("current and not valid"))
    malformed = (malformed_docs.select("project_name", F.concat(F.lit("malformed current masking document: "),
                                                  F.col("reason")).alias("reason")))
    withheld = _shared(_reasons(unknown, malformed))

    detach = (M.policies_to_detach(current, desired)
              .join(kind_mismatched_tables(nodes, objects), C.NODE_KEY, "left_anti")
              .withColumn("phase", F.lit("detach"))
              .withColumn("priority", F.lit(None).cast("int")))
    attach = (M.bind_attachments(to_attach, t.db_columns)
              .withColumn("phase", F.lit("attach")))
    rows = detach.unionByName(attach)
    statement = masking_statement(F.col("phase"), F.col("policy_name"), F.col("schema_name"),
                                  F.col("model_name"), F.col("column_name"),
                                  F.col("grantee_type"), F.col("grantee"), F.col("priority"))
    plan = (rows.withColumn("statement", statement)
            .join(withheld.select("project_name"), "project_name", "left_anti")
            .dropDuplicates(PLAN_KEY)
            .select("project_name", "database_name", "phase", "schema_name", "model_name",
                    "column_name", "grantee", "grantee_type", "policy_name", "priority",
                    "statement"))
    unmaskable = M.unmaskable_columns(to_attach, t.db_columns)
    missing = M.missing_policies(projects, t.attached_masks)
    passing = projects.join(withheld.select("project_name"), "project_name", "left_anti")
    invalid = _finding(malformed_docs, "invalid_masking_document", F.col("doc_id").cast("string"))
    column = F.concat_ws(".", "database_name", "schema_name", "model_name", "column_name")
    # A malformed document says nothing reliable about grantees and columns.
    findings = (_finding(unknown_grantees, "unknown_grantee", F.concat_ws(":", "grantee_type", "grantee"))
                .unionByName(_finding(unmaskable, "unmaskable_column", column, False))
                .join(malformed_docs.select("project_name"), "project_name", "left_anti")
                .unionByName(invalid).unionByName(_finding(missing, "missing_policy", F.col("policy_name"), False)))
    return MaskingPlan(plan, withheld, unmaskable, missing, config_rows, passing, findings)


STEP_OF_PHASE = {"revoke": 1, "grant": 2, "detach": 3, "attach": 4}


def run_report(t: Tables, *findings: DataFrame) -> DataFrame:
    """Everything that a configure run has to report about the projects of the manifests, each finding once."""
    found = findings[0]
    for more in findings[1:]:
        found = found.unionByName(more)
    return found.distinct().join(t.manifest_nodes.select("project_name").distinct(), "project_name", "left_semi")


def plan_project(t: Tables, published: DataFrame | None = None, versions: DataFrame | None = None) -> ProjectPlan:
    """Both halves for every project; a failing half withholds the whole project."""
    nodes = governed_nodes(t)
    access = plan_access(t, published, versions, nodes)
    masking = plan_masking(t, nodes)
    withheld = (access.withheld.withColumn("half", F.lit("access"))
                .unionByName(masking.withheld.withColumn("half", F.lit("masking"))))
    failing = withheld.select("project_name").distinct()
    steps = F.create_map(*[F.lit(x) for kv in STEP_OF_PHASE.items() for x in kv])
    rows = (access.plan.withColumn("half", F.lit("access"))
            .unionByName(masking.plan.select("project_name", "database_name", "phase",
                                             "statement").withColumn("half", F.lit("masking"))))
    plan = (rows.join(failing, "project_name", "left_anti")
            .select("half", "project_name", "database_name", "phase",
                    F.element_at(steps, F.col("phase")).cast("int").alias("step"), "statement"))
    return ProjectPlan(plan, withheld, access, masking)

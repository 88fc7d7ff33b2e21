"""Published grant snapshots: what is in force, who holds it, who used it.

A snapshot row carries statement text; statements are parsed back into
structured privileges with native regular expressions, so the joins that
follow (to memberships, objects and the access log) are plain equi-joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilkit.operators.access import live_rows, tagged_statements
from veilkit.operators.identities import user_holdings
from veilkit.operators.joins import broadcast_if_small
from veilkit.session import checkpoint_root
from veilkit.sources.catalog import IDENTITY_KEY, OBJECT_KEY, expected_kind

TABLE_KEY = ["database_name", "schema_name", "table_name"]
GRANT_PATTERN = r'^GRANT (\S+) ON (SCHEMA )?(\S+) TO (?:(ROLE|GROUP) )?"(.*)";$'
GRANTEE = ["grantee_type", "grantee_name"]
#: Grants in one task, before users take the place of grantees.
GRANTS_A_TASK = 20_000
#: Rows of lists up to which they are broadcast.
LIST_LIMIT = 200_000
#: Parts into which a table's requests are dealt, by day, and the column that tells them.
PARTS, PART = 4, "_part"
WRITE_PRIVILEGES = ("INSERT", "UPDATE", "ALL")


def clean_statement(statement: Column) -> Column:
    """Drop the transport backslash before each double quote."""
    return F.regexp_replace(statement, r'\\"', '"')


def explode_clean(statements: str) -> Column:
    """Explode a statement array with transport backslashes removed."""
    return F.explode(F.transform(statements, clean_statement))


def latest_snapshot(snapshots: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Rows of each project's most recent snapshot version.

    ``versions`` may list more ``(project_name, created_timestamp)``: a
    version without rows has none, but hides those of older ones.

    The latest time is taken over the project's whole table, not per model.
    It is found with a partial aggregate (one row per project) and joined
    back, so no task ever holds all rows of a large project. Nothing is
    cached: a version that another writer adds is seen at once.
    """
    times = snapshots.select("project_name", "created_timestamp")
    if versions is not None:
        times = times.unionByName(versions.select("project_name", "created_timestamp"))
    latest = (times.groupBy("project_name")
              .agg(F.max("created_timestamp").alias("created_timestamp")))
    return snapshots.join(latest, ["project_name", "created_timestamp"], "left_semi")


def snapshot_statements(rows: DataFrame, column: str = "grants") -> DataFrame:
    """Cleaned statements of snapshot rows, one per array element."""
    return rows.select("project_name", "database_name", "schema_name", "model_name",
                       *IDENTITY_KEY,
                       explode_clean(column).alias("statement"))


def parse_grants(statements: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Structured privileges from ``GRANT`` statements.

    ``GRANT P ON s.t TO G;`` gives privilege P on table t of schema s;
    ``GRANT USAGE ON SCHEMA s TO G;`` gives usage (``table_name`` NULL).
    ``G`` is ``"u"``, ``ROLE "r"`` or ``GROUP "g"``. The database is the
    snapshot row's database. Columns named in ``keep`` stay.
    """
    s = F.col("statement")
    target = F.regexp_extract(s, GRANT_PATTERN, 3)
    on_schema = F.regexp_extract(s, GRANT_PATTERN, 2) != ""
    keyword = F.regexp_extract(s, GRANT_PATTERN, 4)
    return (statements.filter(s.rlike(GRANT_PATTERN))
            .select("database_name",
                    F.when(on_schema, target)
                    .otherwise(F.regexp_extract(target, r"^([^.]*)\.(.*)$", 1))
                    .alias("schema_name"),
                    F.when(on_schema, F.lit(None).cast("string"))
                    .otherwise(F.regexp_extract(target, r"^([^.]*)\.(.*)$", 2))
                    .alias("table_name"),
                    F.regexp_extract(s, GRANT_PATTERN, 1).alias("privilege"),
                    F.when(keyword == "ROLE", F.lit("role"))
                    .when(keyword == "GROUP", F.lit("group"))
                    .otherwise(F.lit("user")).alias("grantee_type"),
                    F.regexp_extract(s, GRANT_PATTERN, 5).alias("grantee_name"), *(keep or [])))


def privileges_in_force(snapshots: DataFrame) -> DataFrame:
    """Distinct structured privileges granted by every project's latest snapshot."""
    return parse_grants(snapshot_statements(latest_snapshot(snapshots))).distinct()


def grantees_of(users: DataFrame, closure: DataFrame) -> DataFrame:
    """``(user_name, grantee_type, grantee_name, direct)``: the user and all it holds.

    Marked for broadcast while it is small, which memberships are next to what
    they give access to.
    """
    users = users.filter("user_name is not null").select("user_name").distinct()
    self_rows = users.select("user_name", F.lit("user").alias("grantee_type"),
                             F.col("user_name").alias("grantee_name"), F.lit(True).alias("direct"))
    held = (user_holdings(closure).join(users, "user_name", "left_semi")
            .select("user_name", F.col("holder_type").alias("grantee_type"),
                    F.col("holder_name").alias("grantee_name"), F.lit(False).alias("direct")).distinct())
    checkpoint_root(closure.sparkSession)
    return broadcast_if_small(self_rows.unionByName(held).checkpoint(eager=True))


def by_table(rows: DataFrame, grants: int) -> DataFrame:
    """Deal rows that name grantees to tasks by table.

    Users in place of grantees are many more rows than these. A table's rows
    are together before they grow, so grouping by table and user afterwards
    moves nothing. The number of tasks follows that of the ``grants``.
    """
    return rows.repartition(max(8, grants // GRANTS_A_TASK), *TABLE_KEY)


def _table_grants(privileges: DataFrame) -> tuple[DataFrame, int]:
    """Privileges on tables, kept in the shared folder, and their number."""
    checkpoint_root(privileges.sparkSession)
    granted = privileges.filter(F.col("table_name").isNotNull()).checkpoint(eager=True)
    return granted, granted.count()


def effective_user_privileges(privileges: DataFrame, grantees: DataFrame) -> DataFrame:
    """Per user and table, the privileges held directly or through roles and groups.

    ``grantees`` comes from :func:`grantees_of`.
    """
    held = by_table(*_table_grants(privileges)).join(grantees, GRANTEE)
    direct = F.collect_set(F.when(F.col("direct"), F.col("privilege")))
    return (held.groupBy("user_name", *TABLE_KEY)
            .agg(F.array_sort(F.collect_set("privilege")).alias("privileges"), direct.alias("_direct"))
            .select("user_name", *TABLE_KEY, "privileges",
                    (F.size("privileges") > F.size("_direct")).alias("via_roles")))


def unused_privileges(privileges: DataFrame, grantees: DataFrame, access_log: DataFrame) -> DataFrame:
    """Held table privileges never exercised in the access log.

    Requests join the grants on their table as rows of their own, so held and
    used privileges meet per user without moving the held ones, which are
    many. ``ALL`` counts as used by any request.
    """
    requests = access_log.select(*TABLE_KEY, F.lit("request").alias("grantee_type"),
                                 F.col("user_name").alias("grantee_name"), F.upper("action").alias("privilege"))
    granted, count = _table_grants(privileges.select(*requests.columns))
    requested = F.col("grantee_type") == "request"
    rows = (by_table(granted.unionByName(requests), count + access_log.count() // 50).join(grantees, GRANTEE, "left")
            .withColumn("user_name", F.when(requested, F.col("grantee_name")).otherwise(F.col("user_name")))
            .filter("user_name is not null")
            .groupBy("user_name", *TABLE_KEY)
            .agg(F.collect_set(F.when(~requested, F.col("privilege"))).alias("held"),
                 F.collect_set(F.when(requested, F.col("privilege"))).alias("used")))
    unused = F.filter("held", lambda p: F.when(p == "ALL", F.size("used") == 0).otherwise(~F.array_contains("used", p)))
    return rows.select("user_name", *TABLE_KEY, F.explode(unused).alias("privilege"))


def grantee_label(kind: str, name: str) -> Column:
    """Type and name of a grantee as one string."""
    return F.concat(F.col(kind), F.lit(":"), F.col(name))


def held_lists(closure: DataFrame) -> DataFrame:
    """Per user with memberships, the labels of all it holds as one list, ``held``; for broadcast while they are few."""
    held = user_holdings(closure).filter(F.col("holder_type").isin("user", "role", "group"))
    return broadcast_if_small(held.groupBy("user_name").agg(
        F.collect_set(grantee_label("holder_type", "holder_name")).alias("held")), LIST_LIMIT)


def own_and_held() -> Column:
    """Labels of the user and, from :func:`held_lists`, of all it holds."""
    none = F.array().cast("array<string>")
    return F.coalesce(F.concat(F.array(F.concat(F.lit("user:"), F.col("user_name"))), F.coalesce("held", none)), none)


def decide(requests: DataFrame, grants: DataFrame, closure: DataFrame, holds: Callable[[Column], Column],
           keep: list[str] | None = None) -> DataFrame:
    """Allow or deny every request from the grants on its table and schema.

    ``grants`` are structured privileges; ``holds`` tells whether one of them
    counts for the request. Grants are gathered per table and per schema, and
    what a user holds per user, so a request meets three short lists: neither
    requests nor pairs of users and tables are ever multiplied. Repeated
    deliveries are identical rows and count once. Columns named in ``keep`` stay.

    Requests move once: dealt by table and day, they are told apart and meet
    their table's grants in place. With ``PART`` in ``keep``, what follows can
    be grouped by table and day without moving them again.
    """
    fields = [c for c in grants.columns if c not in (*TABLE_KEY, *GRANTEE)]
    grant = F.struct(grantee_label(*GRANTEE).alias("grantee"), *fields)
    on_tables = (grants.filter("table_name is not null").groupBy(*TABLE_KEY)
                 .agg(F.collect_set(grant).alias("_grants"))
                 .withColumn(PART, F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))))
    on_schemas = (grants.filter("table_name is null").groupBy("database_name", "schema_name")
                  .agg(F.collect_set(grant).alias("_usage")))
    keep, action = keep or [], F.upper("action")
    columns = ["request_id", "requested_at", "user_name", *TABLE_KEY]

    def any_of(given: str, right: Callable[[Column], Column]) -> Column:
        return F.coalesce(F.exists(given, lambda g: right(g) & holds(g) & F.array_contains("_reaches", g.grantee)), F.lit(False))

    allowed = (any_of("_usage", lambda g: F.lit(True))
               & any_of("_grants", lambda g: (g.privilege == action) | (g.privilege == "ALL")))
    part = F.coalesce(F.pmod(F.unix_date(F.to_date("requested_at")), F.lit(PARTS)), F.lit(0))
    return (requests.select(*columns, "action", *[c for c in keep if c != PART], part.alias(PART))
            .repartition(*TABLE_KEY, PART).distinct()
            .join(on_tables, [*TABLE_KEY, PART], "left")
            .join(broadcast_if_small(on_schemas, LIST_LIMIT), ["database_name", "schema_name"], "left")
            .join(held_lists(closure), "user_name", "left")
            .withColumn("_reaches", own_and_held())
            .select(*columns, action.alias("action"), allowed.alias("allowed"), *keep))


def authorize(requests: DataFrame, privileges: DataFrame, closure: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Allow or deny every request from privileges in force.

    A request is allowed when the user, or a role or group it holds, has
    usage on the schema and some held grantee has the upper-cased action or
    ``ALL`` on the table. Unknown users and tables are denied. ``keep`` is
    that of :func:`decide`.
    """
    return decide(requests, privileges, closure, lambda grant: F.lit(True), keep)


def denied_by_table_daily(decisions: DataFrame) -> DataFrame:
    """Requests, denials and distinct denied users per table and day.

    Decisions that still tell their ``PART`` are counted where they are.
    """
    denied = ~F.col("allowed")
    dealt = [c for c in decisions.columns if c == PART]
    return (decisions.groupBy(*TABLE_KEY, F.to_date("requested_at").alias("day"), *dealt)
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum(denied.cast("bigint")).alias("denied"),
                 F.count_distinct(F.when(denied, F.col("user_name"))).alias("denied_users"))
            .drop(PART))


def replay_grants(snapshots: DataFrame, objects: DataFrame, identities: DataFrame) -> DataFrame:
    """Every distinct grant of the latest snapshots on live objects and identities."""
    live = live_rows(latest_snapshot(snapshots), objects, identities)
    return (live.select("project_name", "database_name",
                        explode_clean("grants").alias("statement"))
            .distinct())


def previous_statements(snapshots: DataFrame, objects: DataFrame,
                        identities: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Cleaned grant and revoke statements of the live latest snapshot rows."""
    live = live_rows(latest_snapshot(snapshots, versions), objects, identities)
    tagged = tagged_statements(F.transform("grants", clean_statement),
                               F.transform("revokes", clean_statement))
    return live.select("project_name", "database_name", F.inline(tagged)).distinct()


def dangling_grants(snapshots: DataFrame, objects: DataFrame, identities: DataFrame) -> DataFrame:
    """Latest snapshot rows with grants whose object or identity is gone."""
    key = ["project_name", *OBJECT_KEY, *IDENTITY_KEY]
    rows = (latest_snapshot(snapshots).filter(F.size("grants") > 0)
            .withColumn("_expected", expected_kind(F.col("materialization"))))
    kinds = (objects.groupBy(*OBJECT_KEY)
             .agg(F.collect_set("object_kind").alias("_kinds")))
    ids = identities.select(*IDENTITY_KEY).distinct().withColumn("_id_exists", F.lit(True))
    flagged = (rows.join(kinds, OBJECT_KEY, "left").join(ids, IDENTITY_KEY, "left")
               .select(*key,
                       F.when(F.col("_kinds").isNull(), F.lit("object_missing"))
                       .when(~F.array_contains("_kinds", F.col("_expected")),
                             F.lit("kind_mismatch"))
                       .when(F.col("_id_exists").isNull(), F.lit("identity_missing"))
                       .alias("reason")))
    order = (F.when(F.col("reason") == "object_missing", 0)
             .when(F.col("reason") == "kind_mismatch", 1).otherwise(2))
    return (flagged.filter(F.col("reason").isNotNull())
            .groupBy(*key).agg(F.min_by("reason", order).alias("reason")))


def build_model_name(unique_id: Column) -> Column:
    """Model name of a build: the third dot-separated part of its unique_id."""
    return F.get(F.split(unique_id, r"\."), 2)


def restore_grants(build_runs: DataFrame, snapshots: DataFrame, identities: DataFrame) -> DataFrame:
    """Grants to re-run on every rebuilt non-ephemeral node, from the latest snapshot.

    No object check and no deduplication: a model built twice, or listed
    twice in the snapshot, yields its statements twice.
    """
    kind = F.substring_index("unique_id", ".", 1)
    builds = (build_runs
              .filter((F.col("status") == "success") & (F.col("materialized") != "ephemeral")
                      & kind.isin("model", "seed", "snapshot"))
              .select("run_row_id", "project_name",
                      build_model_name(F.col("unique_id")).alias("model_name")))
    rows = (latest_snapshot(snapshots)
            .join(identities.select(*IDENTITY_KEY).distinct(), IDENTITY_KEY, "left_semi")
            .select("project_name", "model_name", *IDENTITY_KEY, "grants"))
    return (builds.join(rows, ["project_name", "model_name"])
            .select("run_row_id", "project_name", "model_name", *IDENTITY_KEY,
                    explode_clean("grants").alias("statement")))


def identity_blast_radius(snapshots: DataFrame) -> DataFrame:
    """How far each identity's latest published privileges reach."""
    privs = F.transform("grants", lambda g: F.regexp_extract(
        clean_statement(g), r"^GRANT (\S+) ON ", 1))
    rows = (latest_snapshot(snapshots).filter(F.size("grants") > 0)
            .withColumn("_privs", privs))
    table = F.struct(*OBJECT_KEY)
    has_table = F.exists("_privs", lambda p: (p != "USAGE") & (p != ""))
    has_write = F.exists("_privs", lambda p: p.isin(*WRITE_PRIVILEGES))
    has_all = F.exists("_privs", lambda p: p == "ALL")
    return (rows.groupBy(*IDENTITY_KEY)
            .agg(F.count_distinct("project_name").alias("projects"),
                 F.count_distinct(F.when(has_table, table)).alias("tables"),
                 F.count_distinct(F.when(has_write, table)).alias("write_tables"),
                 F.count_distinct(F.when(has_all, table)).alias("all_tables")))


def snapshot_version_diff(snapshots: DataFrame) -> DataFrame:
    """Grant statements added and removed from each version to the next.

    Each statement's own versions are put in order: where the one before a
    version is missing, the statement was added; where the one after it is
    missing, it was removed there. Only the short list of versions is joined.
    """
    project = Window.partitionBy("project_name").orderBy("version_ts")
    versions = (snapshots.select("project_name", F.col("created_timestamp").alias("version_ts")).distinct()
                .withColumn("previous_ts", F.lag("version_ts").over(project))
                .withColumn("next_ts", F.lead("version_ts").over(project)))
    stmts = (snapshots.select("project_name", F.col("created_timestamp").alias("version_ts"),
                              F.explode("grants").alias("statement")).distinct())
    statement = Window.partitionBy("project_name", "statement").orderBy("version_ts")
    seen = (stmts.join(versions, ["project_name", "version_ts"])
            .withColumn("_before", F.lag("version_ts").over(statement))
            .withColumn("_after", F.lead("version_ts").over(statement)))
    added = F.when(F.col("_before").isNull() | (F.col("_before") != F.col("previous_ts")),
                   F.struct("version_ts", F.lit(1).alias("added"), F.lit(0).alias("removed")))
    removed = F.when(F.col("next_ts").isNotNull() & (F.col("_after").isNull() | (F.col("_after") != F.col("next_ts"))),
                     F.struct(F.col("next_ts").alias("version_ts"), F.lit(0).alias("added"), F.lit(1).alias("removed")))
    counts = (seen.select("project_name", F.explode(F.array_compact(F.array(added, removed))).alias("change"))
              .groupBy("project_name", F.col("change.version_ts").alias("version_ts"))
              .agg(F.sum("change.added").alias("added"), F.sum("change.removed").alias("removed")))
    return (versions.join(counts, ["project_name", "version_ts"], "left")
            .select("project_name", "version_ts", "previous_ts",
                    F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
                    F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed")))


# Access level implied by a set of table privileges, and an order for
# telling raised from lowered access (read and write are side by side).
PRIVILEGE_SET_LEVEL = {
    "SELECT": "read",
    "INSERT,UPDATE": "write",
    "INSERT,SELECT,UPDATE": "read_write",
    "ALL": "all",
}
LEVEL_RANK = {"read": 1, "write": 1, "read_write": 2, "all": 3}


def snapshot_levels(snapshots: DataFrame) -> DataFrame:
    """Access level per node and identity in each project's latest snapshot.

    The level is read back from the row's table grants (schema usage
    ignored); a set of privileges no level produces is reported as is.
    """
    privs = F.array_join(F.array_sort(F.array_distinct(F.filter(
        F.transform("grants", lambda g: F.regexp_extract(clean_statement(g),
                                                         r"^GRANT (\S+) ON ", 1)),
        lambda p: (p != "USAGE") & (p != "")))), ",")
    lookup = F.create_map(*[F.lit(x) for kv in PRIVILEGE_SET_LEVEL.items() for x in kv])
    rows = latest_snapshot(snapshots).withColumn("_privs", privs)
    return (rows.filter(F.col("_privs") != "")
            .select("project_name", *OBJECT_KEY, *IDENTITY_KEY,
                    F.coalesce(F.element_at(lookup, F.col("_privs")), F.col("_privs"))
                    .alias("previous_level"))
            .distinct())


def access_level_changes(previous: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per node and identity, the published level against the new one.

    ``previous`` comes from :func:`snapshot_levels`, ``resolved`` from the
    rule resolution. Only pairs whose level differs are kept; ``change`` is
    granted, revoked, raised, lowered or changed (read and write swap).
    """
    key = ["project_name", *OBJECT_KEY, *IDENTITY_KEY]
    new = resolved.select(*key, F.col("access_level").alias("new_level"))
    rank = F.create_map(*[F.lit(x) for kv in LEVEL_RANK.items() for x in kv])
    before, after = F.element_at(rank, F.col("previous_level")), F.element_at(rank, F.col("new_level"))
    return (previous.join(new, key, "full")
            .filter(~F.col("previous_level").eqNullSafe(F.col("new_level")))
            .select(*key, "previous_level", "new_level",
                    F.when(F.col("previous_level").isNull(), F.lit("granted"))
                    .when(F.col("new_level").isNull(), F.lit("revoked"))
                    .when(after > before, F.lit("raised"))
                    .when(after < before, F.lit("lowered"))
                    .otherwise(F.lit("changed")).alias("change")))

"""Flatten access-policy and masking documents stored as JSON text.

Access documents nest folders to any depth, so they are parsed to
``VARIANT`` and opened level by level over all documents at once, several
levels per distributed pass. Masking documents have a
fixed shape and are read with one ``from_json`` schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCESS_LEVELS = ("read", "write", "read_write", "all")
SECTIONS = {"users": "user", "roles": "role", "groups": "group"}
#: Keys that begin so set a rule at their folder; of several, the first written counts.
RULE_KEY = "+access_level"
#: Documents that may have several such keys in a folder: one is longer, or written with escapes.
SEVERAL_KEYS = r'"\+access_level[^"]|\\u00'
# VARIANT sorts the keys of objects; maps keep them as they were written.
_WRITTEN = "struct<databases: map<string, struct<{}>>>".format(
    ", ".join(f"{section}: map<string, string>" for section in SECTIONS))

_IDENTITIES_SQL = """
SELECT d.doc_id, schema_of_variant(d.doc:databases) AS databases_type,
       db.key AS database_name, schema_of_variant(db.value) AS db_type,
       sec.key AS section, schema_of_variant(sec.value) AS section_type,
       idn.key AS identity_name, idn.value AS tree, d.written,
       schema_of_variant(idn.value) AS tree_type
FROM {docs} d,
  LATERAL variant_explode_outer(d.doc:databases) db,
  LATERAL variant_explode_outer(db.value) sec,
  LATERAL variant_explode_outer(sec.value) idn
"""

LEVELS_PER_PASS = 8
_IDENT_COLS = ["doc_id", "database_name", "identity_type", "identity_name"]


def _expandable() -> Column:
    """A folder still to open: an object under any key but a rule key."""
    return (F.schema_of_variant("value").startswith("OBJECT")
            & (F.col("key").isNull() | ~F.col("key").startswith(RULE_KEY)))


def _one_level(rows: DataFrame) -> DataFrame:
    """Replace each open folder by its entries; keep every other row as it is."""
    folder_path = F.when(F.col("key").isNull(), F.lit("/")).otherwise(
        F.concat(F.col("parent_path"), F.col("key"), F.lit("/")))
    written = F.from_json("text", "map<string,string>")
    first = F.get(F.filter(F.map_keys(written), lambda k: k.startswith(RULE_KEY)), 0)
    entries = F.transform(
        F.map_entries(F.col("value").cast("map<string,variant>")),
        lambda e: F.struct(folder_path.alias("parent_path"), e["key"].alias("key"),
                           e["value"].alias("value"), F.element_at(written, e["key"]).alias("text"),
                           F.coalesce(e["key"] == first, F.lit(True)).alias("counts")))
    same = F.array(F.struct("parent_path", "key", "value", "text", "counts"))
    return rows.select(*_IDENT_COLS, F.inline(F.when(_expandable(), entries).otherwise(same)))


def walk_folders(identities: DataFrame, levels_per_pass: int = LEVELS_PER_PASS) -> DataFrame:
    """Every leaf entry of every identity's folder tree, with its folder path.

    Each pass opens ``levels_per_pass`` levels of folders with chained
    generators in a single stage; the rows are then checkpointed to the
    shared folder and checked exactly for folders still unopened, and only
    then does another pass run. Any depth is walked; a typical document
    needs one pass and one check. The result has one row per rule, null
    folder, or ill-typed folder value: ``path`` (the folder holding the
    entry), ``key``, ``value_type``, ``value`` as text and, for rules, whether
    it ``counts`` as the first of its folder. ``tree_text`` is the tree as
    written, or null where no folder has several rules.
    """
    from veilkit.session import checkpoint_root

    checkpoint_root(identities.sparkSession)
    rows = identities.select(*_IDENT_COLS, F.lit(None).cast("string").alias("parent_path"),
                             F.lit(None).cast("string").alias("key"),
                             F.col("tree").alias("value"), F.col("tree_text").alias("text"),
                             F.lit(True).alias("counts"))
    while True:
        for _ in range(levels_per_pass):
            rows = _one_level(rows)
        rows = rows.checkpoint(eager=True)
        if rows.filter(_expandable()).isEmpty():
            break
    return rows.select(*_IDENT_COLS, F.col("parent_path").alias("path"), "key",
                       F.schema_of_variant("value").alias("value_type"),
                       F.col("value").cast("string").alias("value"), "counts")


def parse_access_documents(access_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flatten access documents into rules and quarantine invalid ones.

    Returns ``(rules, quarantine)``. ``rules`` has one row per document,
    database, identity and folder rule (``rule_path`` starts and ends with
    ``/``; a rule directly under the identity has path ``/``). An identity
    whose tree is null, empty or ruleless keeps one row with a null
    ``rule_path`` and ``access_level``. Every key that begins with
    ``+access_level`` sets a rule; of several in one folder, the first written
    counts. A document is invalid when a level
    is not one of read, write, read_write, all, or a folder key holds a
    string, number or list (for example ``access_level`` without ``+``);
    it yields no rules and appears in ``quarantine`` with its reasons.
    """
    spark = access_docs.sparkSession
    docs = (access_docs.dropDuplicates(["doc_id"])
            .select("doc_id", "project_name", "submitted_at",
                    F.try_parse_json("body").alias("doc"),
                    F.when(F.col("body").rlike(SEVERAL_KEYS), F.from_json("body", _WRITTEN)).alias("written")))

    raw_idents = spark.sql(_IDENTITIES_SQL, docs=docs)
    section_map = F.create_map(*[F.lit(x) for kv in SECTIONS.items() for x in kv])
    sections = F.element_at("written.databases", F.col("database_name"))
    tree_text = F.coalesce(*[F.when(F.col("section") == s, F.element_at(sections[s], F.col("identity_name")))
                             for s in SECTIONS])
    idents = (raw_idents
              .filter(F.col("section").isin(*SECTIONS) & F.col("identity_name").isNotNull())
              .withColumn("identity_type", F.element_at(section_map, F.col("section")))
              .select("doc_id", "database_name", "identity_type", "identity_name",
                      "tree", "tree_type", tree_text.alias("tree_text")))

    items = walk_folders(idents.filter(F.col("tree_type").startswith("OBJECT")))

    is_rule = F.col("key").startswith(RULE_KEY)
    rule_problem = (F.when(~F.col("value_type").eqNullSafe("STRING")
                           | ~F.col("value").isin(*ACCESS_LEVELS),
                           F.concat(F.lit("unknown access level at "), F.col("path"))))
    folder_ok = (F.col("value_type").startswith("OBJECT") | (F.col("value_type") == "VOID"))
    kind = (F.when(F.col("value_type").startswith("ARRAY"), F.lit("list"))
            .when(F.col("value_type") == "STRING", F.lit("string"))
            .when(F.col("value_type") == "BOOLEAN", F.lit("boolean"))
            .otherwise(F.lit("number")))
    folder_problem = F.when(~folder_ok, F.concat(
        F.lit("folder key '"), F.col("key"), F.lit("' at "), F.col("path"),
        F.lit(" holds a "), kind))
    walk_problems = (items
                     .select("doc_id", F.when(is_rule, rule_problem)
                             .otherwise(folder_problem).alias("reason"))
                     .filter(F.col("reason").isNotNull()))

    shape_problems = (raw_idents.select(
        "doc_id",
        F.when(~F.coalesce(F.col("databases_type").startswith("OBJECT"), F.lit(False)),
               F.lit("no databases object"))
        .when(F.col("database_name").isNotNull() & ~F.col("db_type").startswith("OBJECT"),
              F.concat(F.lit("database '"), F.col("database_name"), F.lit("' is not an object")))
        .when(F.col("section").isin(*SECTIONS) & F.col("section_type").isNotNull()
              & ~F.col("section_type").startswith("OBJECT") & (F.col("section_type") != "VOID"),
              F.concat(F.lit("section '"), F.col("section"), F.lit("' is not an object")))
        .when(F.col("section").isin(*SECTIONS) & F.col("identity_name").isNotNull()
              & ~F.col("tree_type").startswith("OBJECT") & (F.col("tree_type") != "VOID"),
              F.concat(F.lit("identity '"), F.col("identity_name"), F.lit("' is not an object")))
        .alias("reason"))
        .filter(F.col("reason").isNotNull()))
    json_problems = (docs.filter(F.col("doc").isNull())
                     .select("doc_id", F.lit("body is not valid JSON").alias("reason")))

    problems = json_problems.unionByName(shape_problems).unionByName(walk_problems)
    quarantine = (problems.groupBy("doc_id")
                  .agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
                  .join(docs.select("doc_id", "project_name", "submitted_at"), "doc_id")
                  .select("doc_id", "project_name", "submitted_at",
                          F.array_join("reasons", "; ").alias("reason")))

    ident_key = ["doc_id", "database_name", "identity_type", "identity_name"]
    rules = (items.filter(is_rule & F.col("counts"))
             .select(*ident_key, F.col("path").alias("rule_path"),
                     F.col("value").alias("access_level")))
    ruleless = (idents.select(*ident_key).distinct()
                .join(rules.select(*ident_key), ident_key, "left_anti")
                .select(*ident_key, F.lit(None).cast("string").alias("rule_path"),
                        F.lit(None).cast("string").alias("access_level")))
    flat = (rules.unionByName(ruleless)
            .join(quarantine.select("doc_id"), "doc_id", "left_anti")
            .join(docs.select("doc_id", "project_name", "submitted_at"), "doc_id")
            .select("doc_id", "project_name", "submitted_at", "database_name",
                    "identity_type", "identity_name", "rule_path", "access_level"))
    return flat, quarantine


def flatten_access_rules(access_docs: DataFrame) -> DataFrame:
    """Rules of every valid access document (invalid ones yield no rows)."""
    return parse_access_documents(access_docs)[0]


def latest_document(docs: DataFrame) -> DataFrame:
    """Per project, the document with the greatest submitted_at, then doc_id."""
    return (docs.groupBy("project_name")
            .agg(F.max_by("doc_id", F.struct("submitted_at", "doc_id")).alias("doc_id")))


def document_databases(access_docs: DataFrame) -> DataFrame:
    """``project_name`` and ``database_name``: the databases that each project's newest access document names."""
    current = latest_document(access_docs).select("doc_id")
    databases = F.try_variant_get(F.try_parse_json("body"), "$.databases", "map<string,variant>")
    return (access_docs.join(current, "doc_id", "left_semi")
            .select("project_name", F.explode(F.map_keys(databases)).alias("database_name")).distinct())


def current_valid_rules(access_docs: DataFrame) -> DataFrame:
    """Rules of each project's latest valid access document.

    The document is chosen among documents, not among rules: one that no
    longer configures anybody withdraws all access.
    """
    flat, quarantine = parse_access_documents(access_docs)
    current = latest_document(access_docs.join(quarantine.select("doc_id"), "doc_id", "left_anti"))
    return flat.join(current.select("doc_id"), "doc_id", "left_semi")


MASKING_SCHEMA = (
    "struct<configuration: array<map<string, struct<columns: array<map<string, "
    "struct<users_with_access: array<string>, roles_with_access: array<string>>>>>>>>")

COLUMN_RULE_TYPE = (
    "array<struct<column_name:string,users_with_access:array<string>,"
    "roles_with_access:array<string>>>")


def masking_entries(masking_docs: DataFrame) -> DataFrame:
    """One row per document and model entry, with its ordered column rules.

    ``columns`` lists ``(column_name, users_with_access, roles_with_access)``
    in document order; absent or null grantee lists become empty arrays. An
    entry without columns has an empty list. Order and repeats stay.
    """
    docs = masking_docs.dropDuplicates(["doc_id"])
    parsed = docs.select("doc_id", "project_name", "submitted_at",
                         F.from_json("body", MASKING_SCHEMA).alias("doc"))
    entries = (parsed
               .select("doc_id", "project_name", "submitted_at",
                       F.posexplode("doc.configuration").alias("entry_order", "entry"))
               .select("doc_id", "project_name", "submitted_at", "entry_order",
                       F.explode("entry").alias("model_name", "spec")))
    columns = F.flatten(F.transform(
        F.coalesce(F.col("spec.columns"), F.array()),
        lambda m: F.transform(F.map_entries(m), lambda e: F.struct(
            e["key"].alias("column_name"),
            F.coalesce(e["value"]["users_with_access"], F.array().cast("array<string>"))
            .alias("users_with_access"),
            F.coalesce(e["value"]["roles_with_access"], F.array().cast("array<string>"))
            .alias("roles_with_access")))))
    return entries.select("doc_id", "project_name", "submitted_at", "entry_order",
                          "model_name", columns.cast(COLUMN_RULE_TYPE).alias("columns"))


def check_masking_documents(masking_docs: DataFrame) -> DataFrame:
    """Whether each masking document is well formed and current, with the reason if it isn't.

    A malformed document would otherwise read as one without masks. The
    newest document of a project is its current one even if malformed, so
    that no older one takes its place. Unknown keys do no harm.
    """
    docs = masking_docs.dropDuplicates(["doc_id"])
    kind = F.schema_of_variant
    objects = "array<map<string,variant>>"

    def is_null(value: Column) -> Column:
        return value.isNull() | (kind(value) == "VOID")

    def names(spec: Column, key: str) -> Column:
        value = F.try_variant_get(spec, f"$.{key}", "variant")
        listed = F.try_variant_get(spec, f"$.{key}", "array<variant>")
        return is_null(value) | F.coalesce(
            kind(value).startswith("ARRAY") & F.forall(listed, lambda x: x.isNotNull() & (kind(x) == "STRING")), F.lit(False))

    def spec_holds(spec: Column) -> Column:
        return is_null(spec) | (kind(spec).startswith("OBJECT") & names(spec, "users_with_access")
                                & names(spec, "roles_with_access"))

    def all_hold(items: Column, holds) -> Column:
        return F.coalesce(F.forall(items, lambda item: item.isNotNull() & F.forall(
            F.map_values(item), holds)), F.lit(False))

    def entry_holds(entry: Column) -> Column:
        columns = F.try_variant_get(entry, "$.columns", "variant")
        return F.coalesce(kind(entry).startswith("OBJECT"), F.lit(False)) & (is_null(columns) | (
            kind(columns).startswith("ARRAY") & all_hold(F.try_variant_get(entry, "$.columns", objects), spec_holds)))

    doc = F.try_parse_json("body")
    configuration = F.try_variant_get(doc, "$.configuration", "variant")
    reason = (F.when(doc.isNull(), F.lit("body is not valid JSON"))
              .when(~F.coalesce(kind(doc).startswith("OBJECT") & kind(configuration).startswith("ARRAY"), F.lit(False)),
                    F.lit("configuration is not a list"))
              .when(~all_hold(F.try_variant_get(doc, "$.configuration", objects), entry_holds),
                    F.lit("a model, its columns or their grantees are not of the expected form")))
    current = latest_document(docs).select("doc_id", F.lit(True).alias("current"))
    return (docs.withColumn("reason", reason).join(current, "doc_id", "left")
            .select("doc_id", "project_name", "submitted_at", F.col("reason").isNull().alias("valid"),
                    F.coalesce("current", F.lit(False)).alias("current"), "reason"))


def current_masking_documents(masking_docs: DataFrame) -> DataFrame:
    """Each project's newest masking document, whether or not it configures a model."""
    docs = masking_docs.dropDuplicates(["doc_id"])
    return docs.join(latest_document(docs).select("doc_id"), "doc_id", "left_semi")


def flatten_masking_documents(masking_docs: DataFrame) -> DataFrame:
    """One row per document, model entry and column.

    An entry without columns yields one row with null ``column_order``,
    ``column_name`` and lists. A model named twice yields rows for both.
    """
    entries = masking_entries(masking_docs)
    return (entries
            .select("doc_id", "project_name", "submitted_at", "entry_order", "model_name",
                    F.posexplode_outer("columns").alias("column_order", "rule"))
            .select("doc_id", "project_name", "submitted_at", "entry_order", "model_name",
                    "column_order", F.col("rule.column_name").alias("column_name"),
                    F.col("rule.users_with_access").alias("users_with_access"),
                    F.col("rule.roles_with_access").alias("roles_with_access")))


def flatten_masking_rules(masking_docs: DataFrame) -> DataFrame:
    """One row per masking document, model entry and column."""
    return flatten_masking_documents(masking_docs)

"""Streaming jobs equal their batch twins and resume exactly once."""

import datetime as dt
import os

from pyspark.sql import functions as F

from veilkit import jobs
from veilkit.operators import privileges
from veilkit.sources import ledger
from veilkit.sources.tables import SCHEMAS, read_table
from veilkit.streaming import jobs as stream


def land(spark, data_dir, table, order_col, folder, chunks=3):
    """Copy a small table into ``chunks`` arrival-ordered files."""
    df = read_table(spark, os.path.join(data_dir, "sf0.001"), table)
    rows = sorted(df.collect(), key=lambda r: r[order_col])
    size = len(rows) // chunks + 1
    for i in range(chunks):
        part = rows[i * size:(i + 1) * size]
        spark.createDataFrame(part, SCHEMAS[table]).coalesce(1).write.parquet(
            f"{folder}/landing/chunk={i}")
    return f"{folder}/landing/*"


def test_mask_stream_equals_batch_and_resumes(spark, data_dir, scratch_dir):
    source = land(spark, data_dir, "member_records", "ingested_at", scratch_dir)
    columns = [c for c in SCHEMAS["member_records"].split(", ")]
    names = [c.split(" ")[0] for c in columns if c.split(" ")[0] not in jobs.MEMBER_RECORD_CLEAR]
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    # The first run sees one file; the restart finds the rest.
    q = stream.start_mask_stream(spark, source.replace("*", "*0"), out, ckpt, names,
                                 jobs.MEMBER_RECORD_FAMILIES)
    q.awaitTermination()
    q = stream.start_mask_stream(spark, source, out, ckpt, names, jobs.MEMBER_RECORD_FAMILIES,
                                 available_now=True, max_files_per_trigger=1)
    q.awaitTermination()
    records = read_table(spark, os.path.join(data_dir, "sf0.001"), "member_records")
    got = spark.read.schema(records.schema).parquet(out)
    want = jobs.masked_member_records(records)
    key = [c for c in records.columns if c != "last_login_at"]
    assert got.select(*key).exceptAll(want.select(*key)).count() == 0
    assert want.select(*key).exceptAll(got.select(*key)).count() == 0


def test_masked_stream_for_a_principal(spark, data_dir, scratch_dir):
    source = land(spark, data_dir, "member_records", "ingested_at", scratch_dir)
    records = stream.read_stream(spark, source, "member_records", max_files_per_trigger=1)
    # Made-up attachments: email masked for everyone but role reader; balance for all.
    attachments = spark.createDataFrame(
        [("email", "public", "public", 0), ("email", "reader", "role", 10),
         ("balance", "public", "public", 0)],
        "column_name string, grantee string, grantee_type string, priority int")
    roles = spark.createDataFrame([("reader",)], "role_name string")
    view = stream.masked_stream(records, attachments, "someone", roles, jobs.MEMBER_RECORD_FAMILIES)
    q = (view.writeStream.format("parquet").option("path", f"{scratch_dir}/out")
         .option("checkpointLocation", f"{scratch_dir}/ckpt").trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.read.parquet(f"{scratch_dir}/out").select("record_id", "email", "balance")
    raw = read_table(spark, os.path.join(data_dir, "sf0.001"), "member_records")
    assert got.count() == raw.count()
    joined = got.join(raw.select("record_id", F.col("email").alias("raw_email")), "record_id")
    assert joined.filter(F.col("email").eqNullSafe(F.col("raw_email"))).count() == joined.count()
    assert got.filter(F.col("balance") != -999).count() == 0


def grant_row(grants, name="p"):
    return (name, "db", "s", "t", "table", "user", "ann", grants, [])


def test_ledger_reads_few_runs_and_counts_replayed_batches_once(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(ledger, "FAN", 2)
    rows = spark.range(3)
    for batch in [0, 1, 2, 3, 3, 4, 5, 6, 6]:
        ledger.write_batch(rows, scratch_dir, batch, f"note {batch}")
    runs = ledger.committed_runs(spark, scratch_dir)
    assert [(r.level, r.number) for r in runs] == [(2, 0), (1, 2), (0, 6)]
    read = ledger.read_batches(spark, scratch_dir, "id bigint")
    assert sorted(r[ledger.BATCH] for r in read.collect()) == sorted(list(range(7)) * 3)
    assert [ledger.last_note(spark, scratch_dir, n) for n in (7, 6, 4)] == ["note 6", "note 5", "note 3"]
    assert ledger.read_batches(spark, f"{scratch_dir}/none", "id bigint").count() == 0


def test_records_are_masked_by_the_policy_of_their_time(spark, data_dir, scratch_dir):
    records = read_table(spark, os.path.join(data_dir, "sf0.001"), "member_records").drop("last_login_at").limit(30).collect()
    days = [dt.datetime(2026, 1, d % 9 + 1) for d in range(30)]
    versions = [(dt.datetime(2026, 1, 7), ["email"]), (dt.datetime(2026, 1, 3), ["email", "account_no"])]
    fields = [f.split(" ")[0] for f in SCHEMAS["member_records"].split(", ")]
    rows = [tuple(None if f == "last_login_at" else day if f == "ingested_at" else r[f] for f in fields) for r, day in zip(records, days)]
    known = []
    # The second half holds rows of all days, so it also brings late ones.
    for part, upto in ((rows[:15], 2), (rows[15:], 0)):
        known.append(versions.pop())
        if not versions:
            part = part + part[:1]
        elif upto:
            part = [r for r in part if r[-1] < dt.datetime(2026, 1, 7)]
        spark.createDataFrame(part, SCHEMAS["member_records"]).coalesce(1).write.parquet(f"{scratch_dir}/landing/chunk={len(known)}")
        stream.start_mask_history_stream(
            spark, f"{scratch_dir}/landing/*", f"{scratch_dir}/out", f"{scratch_dir}/ckpt",
            lambda: spark.createDataFrame(known, "since timestamp_ntz, columns array<string>")).awaitTermination()
    got = stream.read_masked(spark, f"{scratch_dir}/out").collect()
    raw = {r[0]: r for r in rows}
    assert len(got) == 16 + sum(r[-1] < dt.datetime(2026, 1, 7) for r in rows[:15])
    for r in got:
        email, number = raw[r.record_id][fields.index("email")], raw[r.record_id][fields.index("account_no")]
        day = r.ingested_at.day
        assert email is None or (r.email == email) == (day < 3)
        assert number is None or (r.account_no == number) == (day < 3 or day >= 7)


def test_hourly_denials_move_decisions_once(spark, scratch_dir, capsys):
    # Made-up decisions; the second batch delivers request 1 again, under newer grants.
    at = dt.datetime(2026, 1, 1, 5, 30)
    rows = [[(1, "ann", False), (2, "ann", True), (3, "bob", True)], [(1, "ann", True), (4, "ann", False)]]
    for batch, decided in enumerate(rows):
        ledger.write_batch(spark.createDataFrame(
            [(i, at, user, "db", "s", "t", "SELECT", allowed) for i, user, allowed in decided], stream.DECISION_SCHEMA), scratch_dir, batch)
    hourly = stream.read_denied_hourly(spark, scratch_dir)
    assert [tuple(r) for r in hourly.collect()] == [(dt.datetime(2026, 1, 1, 5), "ann", 3, 2)]
    capsys.readouterr()
    stream.read_denied_hourly(spark, scratch_dir).explain()
    assert capsys.readouterr().out.count("Exchange") == 1

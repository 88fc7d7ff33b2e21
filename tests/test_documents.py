"""Flattening access and masking documents, valid and invalid."""

import datetime as dt
import json

from veilkit.sources import documents as D
from veilkit.sources.documents import flatten_masking_documents, parse_access_documents

TS = dt.datetime(2026, 1, 1)


def access_docs(spark, *bodies):
    rows = [(i, "p", TS, b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "doc_id bigint, project_name string, "
                                       "submitted_at timestamp_ntz, body string")


def test_rules_paths_and_ruleless_identities(spark):
    body = {"databases": {"db": {
        "users": {"u:1": {"models": {"+access_level": "read", "a": {"b": {"+access_level": "write"}},
                                     "c": None}},
                  "Empty": None, "blank": {}},
        "roles": {"r": {"+access_level": "all"}},
        "groups": {"g": {"x": {"y": None}}}}}}
    flat, quarantine = parse_access_documents(access_docs(spark, body))
    got = {(r["identity_type"], r["identity_name"], r["rule_path"], r["access_level"])
           for r in flat.collect()}
    assert got == {("user", "u:1", "/models/", "read"), ("user", "u:1", "/models/a/b/", "write"),
                   ("user", "Empty", None, None), ("user", "blank", None, None),
                   ("role", "r", "/", "all"), ("group", "g", None, None)}
    assert quarantine.count() == 0


def test_invalid_documents_are_quarantined(spark):
    # Made-up documents for the test, four of them deliberately broken.
    no_plus = {"databases": {"db": {"users": {"u": {"staging": {"access_level": "read"}}}}}}
    bad_level = {"databases": {"db": {"users": {"u": {"+access_level": "admin"}}}}}
    list_folder = {"databases": {"db": {"users": {"u": {"m": [1, 2]}}}}}
    good = {"databases": {"db": {"users": {"u": {"+access_level": "read"}}}}}
    flat, quarantine = parse_access_documents(
        access_docs(spark, no_plus, bad_level, list_folder, good, "{not json"))
    assert {r["doc_id"] for r in flat.collect()} == {3}
    reasons = {r["doc_id"]: r["reason"] for r in quarantine.collect()}
    assert set(reasons) == {0, 1, 2, 4}
    assert "access_level" in reasons[0] and "string" in reasons[0]


def test_first_written_of_several_rule_keys_counts(spark):
    # Made-up documents with keys that only begin like the usual one.
    def doc(folder):
        return '{"databases": {"a.b": {"users": {"u \'1": {"m": {"deep": %s}, "+access_level": "all"}}, "note": 1}}}' % folder

    bodies = ['{"+access_level_old": "write", "+access_level": "read"}', '{"+access_level": "read", "+access_level_old": "write"}',
              '{"+access_level_z": "all"}', '{"+access_level": "read", "+access_level_old": "admin"}',
              '{"\\u002baccess_level_z": "write", "x": {"y": null}, "+access_level": "read"}',
              '{"+access_level_b": "read", "x": {"+access_level_c": "write", "+access_level_a": "all"}}']
    flat, quarantine = parse_access_documents(access_docs(spark, *map(doc, bodies)))
    got = {}
    for r in flat.collect():
        got.setdefault(r["doc_id"], []).append((r["rule_path"], r["access_level"]))
    top = ("/", "all")
    assert {i: sorted(rules) for i, rules in got.items()} == {
        0: [top, ("/m/deep/", "write")], 1: [top, ("/m/deep/", "read")], 2: [top, ("/m/deep/", "all")],
        4: [top, ("/m/deep/", "write")], 5: [top, ("/m/deep/", "read"), ("/m/deep/x/", "write")]}
    assert [r["doc_id"] for r in quarantine.collect()] == [3]


def test_masking_documents_keep_order_and_empty_entries(spark):
    body = {"configuration": [
        {"m1": {"columns": [{"email": {"users_with_access": ["u1", "u1"]}},
                            {"id": None}, {"age": {"roles_with_access": ["r"]}}]}},
        {"m2": {}}, {"m1": {"columns": []}}]}
    docs = spark.createDataFrame([(7, "p", TS, json.dumps(body))],
                                 "doc_id bigint, project_name string, submitted_at timestamp_ntz, "
                                 "body string")
    rows = [(r["entry_order"], r["model_name"], r["column_order"], r["column_name"],
             r["users_with_access"], r["roles_with_access"])
            for r in flatten_masking_documents(docs).orderBy("entry_order", "column_order").collect()]
    assert rows == [(0, "m1", 0, "email", ["u1", "u1"], []), (0, "m1", 1, "id", [], []),
                    (0, "m1", 2, "age", [], ["r"]), (1, "m2", None, None, None, None),
                    (2, "m1", None, None, None, None)]


def test_trees_deeper_than_one_pass_are_walked_whole(spark):
    tree = {"+access_level": "write"}
    for depth in range(20, 0, -1):
        tree = {f"f{depth}": tree}
    tree["+access_level"] = "read"
    body = {"databases": {"db": {"users": {"deep": tree}}}}
    flat, quarantine = parse_access_documents(access_docs(spark, body))
    got = {(r["rule_path"], r["access_level"]) for r in flat.collect()}
    deep_path = "/" + "".join(f"f{d}/" for d in range(1, 21))
    assert got == {("/", "read"), (deep_path, "write")}
    assert quarantine.count() == 0


def test_an_emptied_document_withdraws_its_rules(spark):
    # Made-up documents: the newer one configures nobody.
    old = json.dumps({"databases": {"db": {"users": {"ann": {"+access_level": "all"}}}}})
    docs = spark.createDataFrame(
        [(1, "p", dt.datetime(2026, 1, 1), old), (2, "p", dt.datetime(2026, 1, 2), '{"databases": {}}')],
        "doc_id long, project_name string, submitted_at timestamp_ntz, body string")
    assert D.current_valid_rules(docs).count() == 0
    assert D.current_valid_rules(docs.filter("doc_id = 1")).count() == 1


def test_malformed_masking_documents_are_named(spark):
    # Made-up documents, some of them deliberately malformed.
    good = [
        {"configuration": []},
        {"configuration": [{"m": {}}, {"m": {"columns": None}}, {"m": {"columns": []}}], "other": 1},
        {"configuration": [{"m": {"columns": [{"c": None}, {"c": {"users_with_access": ["u"], "roles_with_access": None}}]}}]},
    ]
    bad = [
        [], {}, {"configuration": {}}, {"configuration": ["m"]}, {"configuration": [{"m": None}]},
        {"configuration": [{"m": {"columns": {"c": None}}}]}, {"configuration": [{"m": {"columns": ["c"]}}]},
        {"configuration": [{"m": {"columns": [{"c": "u"}]}}]},
        {"configuration": [{"m": {"columns": [{"c": {"users_with_access": "u"}}]}}]},
        {"configuration": [{"m": {"columns": [{"c": {"roles_with_access": [1]}}]}}]},
    ]
    bodies = [json.dumps(x) for x in good + bad] + ["not json"]
    docs = spark.createDataFrame(
        [(i, "p", dt.datetime(2026, 1, 1), b) for i, b in enumerate(bodies)],
        "doc_id long, project_name string, submitted_at timestamp_ntz, body string")
    rows = D.check_masking_documents(docs).collect()
    assert {r["doc_id"] for r in rows if r["valid"]} == set(range(len(good)))
    assert all(r["valid"] == (r["reason"] is None) for r in rows)
    assert [r["doc_id"] for r in rows if r["current"]] == [len(bodies) - 1]

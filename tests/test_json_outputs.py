"""JSON-producing jobs against brute-force Python over the same tables."""

import datetime as dt
import json
import os
from decimal import Decimal

import pyarrow.parquet as pq

from sluice.plans import document_jobs as D
from sluice.plans import table_jobs as T
from tests.oracle import data_dir

NUM = (int, float)


def _table(name):
    return pq.read_table(os.path.join(data_dir("sf0.01"), f"{name}.parquet")).to_pylist()


def _profiles():
    return sorted(((r["_id"], json.loads(r["doc"])) for r in _table("profiles")), key=lambda x: x[0])


def _pick(d, names, drop_nulls=False):
    return {k: d[k] for k in names if k in d and not (drop_nulls and d[k] is None)}


def _kept(docs):
    return [(i, d) for i, d in docs if not (isinstance(d.get("name"), str) and d["name"] == "Ava Marlow")]


def _parsed(df, key="_id", col="doc"):
    return {r[key]: json.loads(r[col]) for r in df.collect()}


def test_keyset_page(spark, sf01):
    kept = [(i, d) for i, d in _kept(_profiles()) if i > D.CURSOR][:D.PAGE_SIZE]
    rows = D.keyset_page(spark, sf01).collect()
    assert {r._id: json.loads(r.doc) for r in rows} == {i: _pick(d, ["name", "age"]) for i, d in kept}
    assert {r.next_cursor for r in rows} == {max(i for i, _ in kept)}


def test_raw_document_scan(spark, sf01):
    want = [(i, _pick(d, ["name", "age"])) for i, d in _profiles()
            if d.get("sex") == "02" and isinstance(d.get("age"), NUM) and not isinstance(d.get("age"), bool)
            and d["age"] >= 60][:100]
    assert _parsed(D.raw_document_scan(spark, sf01)) == dict(want)


def test_paged_export_and_resume(spark, sf01):
    kept = _kept(_profiles())
    want = {i: (n // D.PAGE_SIZE, {"_id": i, **_pick(d, ["name", "age"], drop_nulls=True)})
            for n, (i, d) in enumerate(kept)}
    got = {r._id: (r.page, json.loads(r.json)) for r in D.paged_export(spark, sf01).collect()}
    assert got == want
    rest = [(i, d) for i, d in kept if i > D.CURSOR]
    want = {i: (n // D.PAGE_SIZE, {"_id": i, **_pick(d, ["name", "age"], drop_nulls=True)})
            for n, (i, d) in enumerate(rest)}
    got = {r._id: (r.page, json.loads(r.json)) for r in D.incremental_export_resume(spark, sf01).collect()}
    assert got == want


def test_collection_scan_typed(spark, sf01):
    def text(x):
        return None if x is None else x if isinstance(x, str) else json.dumps(x, separators=(",", ":"))
    want = {}
    for i, d in _profiles():
        apps = d.get("apps")
        want[i] = (text(d.get("name")), text(d.get("sex")),
                   None if not isinstance(apps, list) else tuple(text(a) for a in apps))
    got = {r._id: (r.name, r.sex, None if r.apps is None else tuple(r.apps))
           for r in D.collection_scan_typed(spark, sf01).collect()}
    assert got == want


def test_rows_to_documents(spark, sf01):
    def render(v):
        if isinstance(v, Decimal):
            return v
        if isinstance(v, dt.datetime):
            return v.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        return v
    want = {r["row_id"]: {k: render(v) for k, v in r.items()} for r in _table("accounts")}
    got = {r.row_id: json.loads(r.doc, parse_float=Decimal) for r in D.rows_to_documents(spark, sf01).collect()}
    for k, w in want.items():
        g = {a: (Decimal(b) if isinstance(b, int) and isinstance(w[a], Decimal) else b) for a, b in got[k].items()}
        assert g == w


def _nested():
    out = {}
    for r in _table("accounts"):
        out.setdefault(r["acct_no"], []).append((r["level"], r["city"]))
    def key(x):
        return tuple((v is not None, v) for v in x)
    return {k: sorted(v, key=key) for k, v in out.items()}


def test_nest_rows_and_save(spark, sf01):
    want = _nested()
    got = {r.acct_no: [tuple(x) for x in r.rows] for r in T.nest_rows(spark, sf01).collect()}
    assert got == want
    docs = {r.acct_no: json.loads(r.doc) for r in T.nest_and_save(spark, sf01).collect()}
    assert docs == {k: {"acct_no": k, "rows": [{"level": a, "city": b} for a, b in v]} for k, v in want.items()}


def test_project_fields(spark, sf01):
    def text(x):
        return x if isinstance(x, str) else None
    want = {i: (text(d.get("name")), text(d["address"].get("city")) if isinstance(d.get("address"), dict) else None)
            for i, d in _profiles()}
    df = D.project_fields(spark, sf01)
    assert df.columns == ["_id", "name", "address_city"]
    assert {r._id: (r.name, r.address_city) for r in df.collect()} == want

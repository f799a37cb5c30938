"""Queries without a SQL statement, checked against straightforward Python over the same tables."""

import math
import re
import xml.etree.ElementTree as ET

import pandas as pd
import pytest

from fleetlens import jobs
from tests.helpers import data_root

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def folder():
    return str(data_root() / FOLDER)


def latest_texts(df: pd.DataFrame, key: str, value: str, scope=("server_id",)) -> dict:
    out = {}
    for k, g in df.groupby([*scope, key], dropna=False):
        nn = g[g[value].notna()]
        if len(nn):
            top = nn[nn.captured_at == nn.captured_at.max()]
            out[k] = min(top[value])
        else:
            out[k] = None
    return out


def test_statement_text_extract(spark, folder):
    qs = pd.read_parquet(f"{folder}/query_stats.parquet")
    st = pd.read_parquet(f"{folder}/sql_text.parquet")
    texts = latest_texts(st, "handle", "text")
    expected = {}
    for r in qs[["server_id", "sql_handle", "statement_start_offset", "statement_end_offset"]].drop_duplicates().itertuples():
        text = texts.get((r.server_id, r.sql_handle))
        if text is None:
            cut = None
        else:
            units = text.encode("utf-16-le")
            end = len(units) if r.statement_end_offset == -1 else (r.statement_end_offset // 2) * 2
            cut = units[(r.statement_start_offset // 2) * 2:end].decode("utf-16-le")
        expected[(r.server_id, r.sql_handle, r.statement_start_offset, r.statement_end_offset)] = cut
    got = {(r.server_id, r.sql_handle, r.statement_start_offset, r.statement_end_offset): r.statement_text
           for r in jobs.statement_text_extract(spark, folder).collect()}
    assert got == expected


def normal_form(text: str) -> str:
    out, i = [], 0
    while i < len(text):
        c = text[i]
        if c in "Nn" and text[i + 1:i + 2] == "'" or c == "'":
            j = i + (2 if c != "'" else 1)
            while j < len(text):
                if text[j] == "'":
                    if text[j + 1:j + 2] == "'":
                        j += 2
                        continue
                    j += 1
                    break
                j += 1
            out.append("?")
            i = j
            continue
        out.append(c)
        i += 1
    text = "".join(out)
    text = re.sub(r"(?<![^\W_]|[0-9_@#$])[0-9]+(?:\.[0-9]+)?", "?", text)
    text = "".join(c.lower()[0] for c in text)    # simple lower case: each character alone
    text = re.sub(r"[ \t\r\n]+", " ", text)
    return text.strip(" ")


def test_statement_fingerprints(spark, folder):
    st = pd.read_parquet(f"{folder}/sql_text.parquet")
    texts = latest_texts(st, "handle", "text")
    groups = {}
    for (server, handle), text in texts.items():
        if text is not None:
            groups.setdefault(normal_form(text), set()).add((server, handle))
    expected = {k: (len(v), len({s for s, _ in v})) for k, v in groups.items()}
    got = {r.normalized: (r.handles, r.servers) for r in jobs.statement_fingerprints(spark, folder).collect()}
    assert got == expected


def test_plan_operator_counts_and_cost(spark, folder):
    qp = pd.read_parquet(f"{folder}/query_plans.parquet")
    plans = latest_texts(qp, "plan_handle", "query_plan")
    ops, costs = {}, {}
    for (server, handle), xml in plans.items():
        if xml is None:
            continue
        try:
            root = ET.fromstring(xml)
        except ET.ParseError:
            continue
        local = [(el.tag.split("}")[-1], el.attrib) for el in root.iter()]
        for tag, attrs in local:
            if tag == "RelOp" and "PhysicalOp" in attrs:
                key = (server, handle, attrs["PhysicalOp"])
                ops[key] = ops.get(key, 0) + 1
        stmt_costs = [float(a["StatementSubTreeCost"]) for t, a in local if t == "StmtSimple" and "StatementSubTreeCost" in a]
        sizes = [int(a["CachedPlanSize"]) for t, a in local if t == "QueryPlan" and "CachedPlanSize" in a]
        costs[(server, handle)] = (sum(1 for t, _ in local if t == "StmtSimple"),
                                   sum(stmt_costs) if stmt_costs else None,
                                   sum(1 for t, _ in local if t == "RelOp"), max(sizes) if sizes else None)
    got_ops = {(r.server_id, r.plan_handle, r.physical_op): r.n for r in jobs.plan_operator_counts(spark, folder).collect()}
    assert got_ops == ops
    got = {(r.server_id, r.plan_handle): (r.statements, r.total_cost, r.operators, r.cached_plan_kb)
           for r in jobs.plan_subtree_cost(spark, folder).collect()}
    assert got.keys() == costs.keys()
    for k, (s, c, o, kb) in costs.items():
        gs, gc, go, gkb = got[k]
        assert (gs, go, gkb) == (s, o, kb)
        assert (gc is None and c is None) or math.isclose(gc, c, rel_tol=1e-9)


def test_approximate_queries_meet_their_error_bounds(spark, folder):
    conns = pd.read_parquet(f"{folder}/connections.parquet")
    conns["day"] = conns.captured_at.dt.date
    exact = conns.dropna(subset=["connection_id"]).groupby(["server_id", "day"]).connection_id.nunique()
    for r in jobs.approx_distinct_connections(spark, folder).collect():
        assert abs(r.connections_est - exact[(r.server_id, r.day)]) <= 0.05 * exact[(r.server_id, r.day)]

    req = pd.read_parquet(f"{folder}/requests.parquet").drop_duplicates()
    for r in jobs.approx_wait_time_quantiles(spark, folder).collect():
        vals = sorted(req[(req.server_id == r.server_id) & (req.wait_type == r.wait_type)].wait_time)
        assert r.n == len(vals) and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            target = math.ceil(q * len(vals))
            assert min(abs(k - target) for k in ranks) <= 0.01 * len(vals)

    raw = pd.read_parquet(f"{folder}/requests.parquet")
    counts = raw.sql_handle.dropna().value_counts()
    n = int(counts.sum())
    top = jobs.approx_top_statements(spark, folder).collect()
    assert len(top) <= 10
    tenth = sorted(counts.values, reverse=True)[min(9, len(counts) - 1)]
    for r in top:
        assert counts[r.sql_handle] <= r.est_count <= counts[r.sql_handle] + 0.001 * n
    must = set(counts[counts > tenth + 0.001 * n].index)
    assert must <= {r.sql_handle for r in top}


def test_sample_is_reproducible_and_sized(spark, folder):
    a = sorted(map(tuple, jobs.sample_requests(spark, folder).collect()), key=str)
    b = sorted(map(tuple, jobs.sample_requests(spark, folder).collect()), key=str)
    assert a == b
    req = pd.read_parquet(f"{folder}/requests.parquet").drop_duplicates()
    for server, n in req.groupby("server_id").size().items():
        k = sum(1 for r in a if r[0] == server)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_workload_clusters_cover_every_server(spark):
    folder = str(data_root() / "sf0.1")
    out = jobs.server_workload_clusters(spark, folder).collect()
    servers = pd.read_parquet(f"{folder}/wait_stats.parquet").server_id.unique()
    assert sorted(r.server_id for r in out) == sorted(servers)


def test_statement_cpu_by_fingerprint(spark, folder):
    from pathlib import Path

    from tests.helpers import duck_views

    con = duck_views(folder)
    sql = (Path(__file__).resolve().parents[1] / "fleetlens" / "plans" / "query_stats_deltas.sql").read_text()
    deltas = con.sql(sql).df()
    per = deltas.groupby(["server_id", "sql_handle", "statement_start_offset", "statement_end_offset"])[
        ["worker_time", "executions"]].sum()
    st = pd.read_parquet(f"{folder}/sql_text.parquet")
    texts = latest_texts(st, "handle", "text")
    expected = {}
    for (server, handle, start, end), row in per.iterrows():
        text = texts.get((server, handle))
        if text is None:
            continue
        units = text.encode("utf-16-le")
        stop = len(units) if end == -1 else (end // 2) * 2
        shape = normal_form(units[(start // 2) * 2:stop].decode("utf-16-le"))
        e = expected.setdefault(shape, [0, set(), 0, 0])
        e[0] += 1
        e[1].add(server)
        e[2] += int(row.worker_time)
        e[3] += int(row.executions)
    expected = {k: (n, len(s), w, x) for k, (n, s, w, x) in expected.items()}
    got = {r.normalized: (r.statements, r.servers, r.worker_time, r.executions)
           for r in jobs.statement_cpu_by_fingerprint(spark, folder).collect()}
    assert got == expected

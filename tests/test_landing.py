"""Strict landed-CSV jobs, checked against a plain Python reading of the same lines."""

from __future__ import annotations

import os
import re

import pandas as pd
import pytest

from verdant.plans import landing
from verdant.sources import landed_csv as lc

LAYOUT = {  # kind -> (field count, numeric positions and types, header)
    "sales_orders": (7, {0: "bigint", 4: "int", 5: "float"}, True),
    "student_scores": (4, {2: "float", 3: "float"}, True),
    "trees": (14, {}, False),
}


def py_fields(line: str) -> list[str]:
    """Split on commas outside quotes, then unquote, one character at a time."""
    fields, cur, inside, i = [], [], False, 0
    while i < len(line):
        ch = line[i]
        if ch == '"':
            if inside and i + 1 < len(line) and line[i + 1] == '"':
                cur.append('"')
                i += 2
                continue
            inside = not inside
        elif ch == "," and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    return fields


def py_number_ok(text: str, kind: str, t: str) -> bool:
    if t in ("int", "bigint"):
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            return False
        bits = 64 if t == "bigint" else 32
        return -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)
    if not re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)", text):
        return False
    return kind == "student_scores" or abs(float(text)) <= 3.4028234663852886e38


def py_fault(kind: str, line: str):
    n, nums, _ = LAYOUT[kind]
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return "blank", None
    fields = py_fields(text)
    if len(fields) != n:
        return "field_count", fields
    if any(fields[i] == "" for i in nums):
        return "empty_number", fields
    if not all(py_number_ok(fields[i], kind, t) for i, t in nums.items()):
        return "bad_number", fields
    return None, fields


def py_checked(folder: str) -> pd.DataFrame:
    df = pd.read_parquet(os.path.join(folder, "csv_files.parquet"))
    df["kind"] = df.file_name.str.extract(r"^landing/([^/]+)/")[0]
    df = df[df.kind.isin(LAYOUT)].copy()
    df["is_header"] = [LAYOUT[k][2] and n == 1 for k, n in zip(df.kind, df.line_no)]
    res = [py_fault(k, line) if not h else (None, None) for k, line, h in zip(df.kind, df.line, df.is_header)]
    df["fault"] = [r[0] for r in res]
    df["fields"] = [r[1] for r in res]
    return df


@pytest.fixture(scope="module")
def expected(sf001):
    return py_checked(sf001)


def test_quarantine_matches(spark, sf001, expected):
    for kind, job in [("sales_orders", landing.sales_orders_csv_quarantine_job),
                      ("student_scores", landing.student_scores_csv_quarantine_job)]:
        got = {tuple(r) for r in job(spark, sf001).collect()}
        exp = expected[(expected.kind == kind) & expected.fault.notna()]
        assert got == set(zip(exp.file_name, exp.line_no, exp.line, exp.fault))
        assert len(got) > 0


def test_file_validation_matches(spark, sf001, expected):
    got = {r.file_name: tuple(r) for r in landing.csv_file_validation_job(spark, sf001).collect()}
    for name, g in expected.groupby("file_name"):
        data = g[~g.is_header]
        bad = data[data.fault.notna()]
        first = int(bad.line_no.min()) if len(bad) else None
        assert got[name] == (name, g.kind.iloc[0], len(data), len(bad), first, len(bad) == 0)
    assert len(got) == expected.file_name.nunique()


def test_fault_counts_match(spark, sf001, expected):
    got = {(r.kind, r.fault): (r.bad_lines, r.files) for r in landing.csv_fault_counts_job(spark, sf001).collect()}
    bad = expected[expected.fault.notna()]
    exp = {k: (len(g), g.file_name.nunique()) for k, g in bad.groupby(["kind", "fault"])}
    assert got == exp


def test_strict_loads_match(spark, sf001, expected):
    good_files = {n for n, g in expected.groupby("file_name") if g.fault.isna().all()}
    for kind, job in [("sales_orders", landing.sales_orders_csv_load_job),
                      ("student_scores", landing.student_scores_csv_load_job),
                      ("trees", landing.trees_csv_load_job)]:
        rows = job(spark, sf001).collect()
        exp = expected[(expected.kind == kind) & ~expected.is_header & expected.file_name.isin(good_files)]
        assert len(rows) == len(exp)
        by_key = {(r.file_name, r.line_no): r for r in rows}
        for name, no, fields in zip(exp.file_name, exp.line_no, exp.fields):
            r = by_key[(name, no)]
            n, nums, _ = LAYOUT[kind]
            for i in range(n):
                v = r[2 + i]
                if i in nums:
                    want = float(fields[i]) if nums[i] == "float" else int(fields[i])
                    assert v == pytest.approx(want, rel=1e-6)
                else:
                    assert v == fields[i]


def test_good_rows_feed_totals(spark, sf001, expected):
    got = landing.student_totals_from_csv_job(spark, sf001).collect()
    exp = expected[(expected.kind == "student_scores") & ~expected.is_header & expected.fault.isna()]
    assert len(got) == len(exp) > 0
    listing = landing.tree_inventory_from_csv_job(spark, sf001).collect()
    exp_trees = expected[(expected.kind == "trees") & expected.fault.isna()]
    assert len(listing) == len(exp_trees) > 0


def test_edge_lines(spark):
    # made-up landed lines for the test: quoting, escapes, faults, CR endings
    rows = [
        ("landing/sales_orders/a.csv", 1, "\ufeffID,Customer,Product,Date,Quantity,Rate,Tags"),
        ("landing/sales_orders/a.csv", 2, '1,"North, East & Co",Pen,2024/01/02,3,1.5,"Bulk:Rush"'),
        ("landing/sales_orders/a.csv", 3, '2,"Say ""hi""",Pen,2024/01/02,3,1.5,\r'),
        ("landing/sales_orders/b.csv", 1, "ID,Customer,Product,Date,Quantity,Rate,Tags"),
        ("landing/sales_orders/b.csv", 2, ""),
        ("landing/sales_orders/b.csv", 3, "1,a,b,c,5,1.0"),
        ("landing/sales_orders/b.csv", 4, "1,a,b,c,,abc,t"),
        ("landing/sales_orders/b.csv", 5, "99999999999999999999,a,b,c,5,1.0,t"),
        ("landing/sales_orders/b.csv", 6, "ID,Customer,Product,Date,Quantity,Rate,Tags"),
        ("landing/sales_orders/b.csv", 7, "3,a,b,c,40000,2.5,t"),
        ("landing/student_scores/c.csv", 1, "Student,Subject,Class Score,Test Score"),
        ("landing/student_scores/c.csv", 2, "Ada,Physics,99999999999999999999,1.0"),
        ("landing/trees/d.csv", 1, "tree_id,address,town,species,species_desc,common_name,age_desc,height,spread,trunk,actual_trunk,condition,lat,long"),
        ("landing/trees/d.csv", 2, '008,"2, High Street",E,B,Bp,Birch,,n/a,3,20,19,Fair,53.2,-6.2\r'),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    orders = lc.strict_load(df, lc.ORDERS)
    good = {r.line_no: tuple(r) for r in orders.good_rows.collect()}
    assert good[2][3] == "North, East & Co" and good[3][3] == 'Say "hi"' and good[3][8] == ""
    assert good[7][6] == 40000
    faults = {r.line_no: r.fault for r in orders.quarantine.collect()}
    assert faults == {2: "blank", 3: "field_count", 4: "empty_number", 5: "bad_number", 6: "bad_number"}
    assert {r.line_no for r in orders.rows.collect()} == {2, 3}
    assert {tuple(r) for r in orders.rejected.collect()} == {("landing/sales_orders/b.csv", 2)}
    score_rows = lc.strict_load(df, lc.SCORES).rows.collect()
    assert score_rows[0].class_score == pytest.approx(1e20)
    tree_rows = lc.strict_load(df, lc.TREES).rows.collect()
    assert len(tree_rows) == 2 and tree_rows[1].address == "2, High Street" and tree_rows[1].age_desc == ""
    assert tree_rows[1].long == "-6.2" and tree_rows[0].tree_id == "tree_id"


def test_unquote_general_forms(spark):
    cases = ['"a""b"', 'ab"c,d"e', '""', '"', '"""', '"a""', 'x""y', 'plain']
    df = spark.createDataFrame([(c,) for c in cases], "f string")
    got = [r.v for r in df.select(lc.unquote(df.f).alias("v")).collect()]
    for c, g in zip(cases, got):
        assert g == "".join(py_fields(c.replace(",", "\u0001"))).replace("\u0001", ","), (c, g)


def test_unquote_and_split_random_lines(spark):
    import random
    rnd = random.Random(11)
    alphabet = 'ab",' + "\u0000"
    lines = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 14))) for _ in range(400)]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    parsed = df.select("line", lc.split_fields(df.line).alias("raw"))
    values = [lc.unquote(lc.field_at(parsed.raw, i)).alias(f"f{i}") for i in range(15)]
    got = parsed.select("line", "raw", *values).collect()
    for r in got:
        fields = py_fields(r.line)
        assert len(r.raw) == len(fields), r.line
        assert [r[f"f{i}"] for i in range(len(fields))] == fields, r.line


SQL_CASES = [
    ("sales_orders_csv_load", landing.sales_orders_csv_load_job, landing.SALES_ORDERS_CSV_LOAD_SQL),
    ("sales_orders_csv_quarantine", landing.sales_orders_csv_quarantine_job, landing.SALES_ORDERS_CSV_QUARANTINE_SQL),
    ("student_scores_csv_load", landing.student_scores_csv_load_job, landing.STUDENT_SCORES_CSV_LOAD_SQL),
    ("student_scores_csv_quarantine", landing.student_scores_csv_quarantine_job, landing.STUDENT_SCORES_CSV_QUARANTINE_SQL),
    ("trees_csv_load", landing.trees_csv_load_job, landing.TREES_CSV_LOAD_SQL),
    ("csv_file_validation", landing.csv_file_validation_job, landing.CSV_FILE_VALIDATION_SQL),
    ("csv_fault_counts", landing.csv_fault_counts_job, landing.CSV_FAULT_COUNTS_SQL),
    ("vendor_quantities_from_csv", landing.vendor_quantities_from_csv_job, landing.VENDOR_QUANTITIES_FROM_CSV_SQL),
    ("student_totals_from_csv", landing.student_totals_from_csv_job, landing.STUDENT_TOTALS_FROM_CSV_SQL),
    ("tree_inventory_from_csv", landing.tree_inventory_from_csv_job, landing.TREE_INVENTORY_FROM_CSV_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql):
    from compare import assert_matches_sql
    path = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, path), sql, path)


def test_strict_load_write_matches_lazy_outputs(spark, sf001, scratch):
    load = lc.strict_load(landing._csv_files(spark, sf001), lc.ORDERS)
    load.write(scratch)
    for suffix, df in [("", load.rows), ("_rejected_files", load.rejected), ("_quarantine", load.quarantine)]:
        written = spark.read.parquet(f"{scratch}/sales_orders{suffix}")
        assert sorted(map(tuple, written.collect())) == sorted(map(tuple, df.collect()))


def test_load_jobs_write_all_their_tables(spark, sf001, scratch, expected):
    for kind, job in [("sales_orders", landing.sales_orders_csv_load_job),
                      ("student_scores", landing.student_scores_csv_load_job), ("trees", landing.trees_csv_load_job)]:
        out = f"{scratch}/load-{kind}"
        rows = job(spark, sf001, out)
        assert spark.read.parquet(f"{out}/{kind}").count() == rows.count()
        bad = expected[(expected.kind == kind) & expected.fault.notna()]
        rejected = {tuple(r) for r in spark.read.parquet(f"{out}/{kind}_rejected_files").collect()}
        assert rejected == set(bad.groupby("file_name").line_no.min().items())


def test_quarantine_jobs_write_good_and_bad_lines(spark, sf001, scratch, expected):
    for kind, job in [("sales_orders", landing.sales_orders_csv_quarantine_job),
                      ("student_scores", landing.student_scores_csv_quarantine_job),
                      ("sales_orders", landing.vendor_quantities_from_csv_job)]:
        out = f"{scratch}/{job.__name__}"
        job(spark, sf001, out)
        lines = expected[(expected.kind == kind) & ~expected.is_header]
        assert spark.read.parquet(f"{out}/{kind}").count() == lines.fault.isna().sum()
        assert spark.read.parquet(f"{out}/{kind}_quarantine").count() == lines.fault.notna().sum()


def test_landed_tree_inventory_writes_the_count(spark, sf001, scratch):
    listing = landing.tree_inventory_from_csv_job(spark, sf001, scratch + "/trees")
    assert spark.read.parquet(scratch + "/trees/count").first().row_count == listing.count() > 0


def test_quarantining_write_keeps_good_lines(spark, sf001, scratch):
    load = lc.strict_load(landing._csv_files(spark, sf001), lc.ORDERS)
    load.write(scratch, keep_good_lines=True)
    written = spark.read.parquet(f"{scratch}/sales_orders")
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, load.good_rows.collect()))
    assert written.count() > load.rows.count()

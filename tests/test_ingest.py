"""Delivery parsing, quarantine and the upsert, checked against a plain-Python parse."""

import csv
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelcast.plans import ingest
from panelcast.plans.exploration import CURATE_PANEL_SQL
from panelcast.session import write_table
from panelcast.sources import delivery as dv
from panelcast.sources.panel import MEASURES
from tests.conftest import data_dir, duck

MISSING = {"", "NA", "NaN", "n/a", "NULL", "#N/A", "nan"}
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _py_parse(lines):
    """Brute-force reading of (file, line_no, line) triples by the documented rules."""
    import re

    headers = {f: next(csv.reader([ln])) for f, n, ln in lines if n == 1}
    header_lines = {f: ln for f, n, ln in lines if n == 1}
    rows, quarantined, kinds = {}, set(), {}
    for f, n, ln in lines:
        if n == 1:
            kinds[(f, n)] = "header"
            continue
        if ln.strip() == "":
            kinds[(f, n)] = "blank"
            continue
        if ln == header_lines.get(f):
            kinds[(f, n)] = "repeated_header"
            continue
        head = [h.strip() for h in headers.get(f, [])]
        ok = bool(head) and ln.count('"') % 2 == 0
        fields = next(csv.reader([ln])) if ok else []
        ok = ok and len(fields) == len(head)
        rec = dict(zip(head, fields)) if ok else {}
        ok = ok and re.match(r"^[+-]?[0-9]+$", rec.get("region_id", "x")) is not None
        ok = ok and re.match(r"^[0-9]+(\.0+)?$", rec.get("year", "x")) is not None
        for m in MEASURES:
            v = rec.get(m)
            ok = ok and (v is None or v in MISSING or re.match(NUMBER, v) is not None)
        if not ok:
            quarantined.add((f, n))
            kinds[(f, n)] = "quarantined"
            continue
        kinds[(f, n)] = "row"
        measures = tuple(None if rec.get(m) is None or rec[m] in MISSING else float(rec[m]) for m in MEASURES)
        rows[(f, n)] = (
            int(rec["region_id"]), rec.get("country"), rec.get("countrycode"), rec.get("region"),
            int(rec["year"].split(".")[0]), *measures,
        )
    return rows, quarantined, kinds


def _lines(spark, sf):
    return spark.read.parquet(f"{data_dir(sf)}/panel_lines.parquet")


def _eq(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12) or (math.isnan(a) and math.isnan(b))
    return a == b


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_rows_and_quarantine_match_plain_python(spark, sf):
    lines = _lines(spark, sf)
    triples = [(r.file, r.line_no, r.line) for r in lines.collect()]
    rows, quarantined, kinds = _py_parse(triples)
    got = {(r.file, r.line_no): tuple(r)[2:] for r in dv.parse_rows(lines).collect()}
    assert set(got) == set(rows)
    for k, v in rows.items():
        assert all(_eq(a, b) for a, b in zip(got[k], v)), (k, got[k], v)
    q = dv.quarantine(lines).collect()
    assert {(r.file, r.line_no) for r in q} == quarantined
    assert all(r.reason for r in q)
    # Every line is exactly one kind.
    got_kinds = {(r.file, r.line_no): r.kind for r in dv.classify(lines).select("file", "line_no", "kind").collect()}
    assert got_kinds == kinds


def test_made_up_lines(spark):
    # Made-up delivery lines covering each rule: reordered and extra columns, quoting, missing tokens.
    header = "year,source,region_id,country,countrycode,region," + ",".join(MEASURES)
    twelve = ",".join(["1.5"] * 12)
    lines = [
        ("f", 1, header),
        ("f", 2, f'1987.0,x,7,"Land, Upper",LND,"R ""one""",{twelve}'),
        ("f", 3, "1987,x,7,Land,LND,R,NA,2e+06,.5,-3,NaN,nan,n/a,NULL,#N/A,,1E-3,4."),
        ("f", 4, ""),
        ("f", 5, header),
        ("f", 6, f"1987.5,x,7,Land,LND,R,{twelve}"),
        ("f", 7, f"1987,x,7.0,Land,LND,R,{twelve}"),
        ("f", 8, f'1987,x,7,"Land,LND,R,{twelve}'),
        ("f", 9, "1987,x,7,Land,LND,R," + ",".join(["1,5"] + ["1"] * 11)),
        ("f", 10, "1987,x,7,Land,LND,R," + ",".join(['"1,5"'] + ["1"] * 11)),
        ("f", 11, "1987,x,7,Land,LND,R," + ",".join(["none"] + ["1"] * 11)),
        ("f", 12, f"1987,x,7,Land,LND,R,{twelve}"),
        ("f", 13, f"1987,x,7,Land,LND,R,{twelve}"),
    ]
    df = spark.createDataFrame(lines, "file string, line_no bigint, line string")
    kinds = dict(((r.line_no, r.kind) for r in dv.classify(df).collect()))
    assert kinds == {
        1: "header", 2: "row", 3: "row", 4: "blank", 5: "repeated_header", 6: "quarantined",
        7: "quarantined", 8: "quarantined", 9: "quarantined", 10: "quarantined", 11: "quarantined",
        12: "row", 13: "row",
    }
    rows = {r.line_no: r for r in dv.parse_rows(df).collect()}
    assert rows[2].country == "Land, Upper" and rows[2].region == 'R "one"' and rows[2].year == 1987
    assert rows[3].pop is None and rows[3].emp == 2e6 and rows[3].hc == 0.5 and rows[3].labsh == -3.0
    assert all(getattr(rows[3], m) is None for m in ["rgdpna", "rgdpe", "rgdpo", "ccon", "cda", "pl_c"])
    assert rows[3].pl_m == 1e-3 and rows[3].pl_x == 4.0
    assert {n: k for (_, n), k in _py_parse(lines)[2].items()} == kinds


def test_upsert_matches_plain_merge_and_is_idempotent(spark, tmp_path):
    sf = "sf0.01"
    lines = _lines(spark, sf)
    rows, _, _ = _py_parse([(r.file, r.line_no, r.line) for r in lines.collect()])
    panel = duck(CURATE_PANEL_SQL, sf)
    names = dict(duck("SELECT countrycode, country FROM countries", sf).itertuples(index=False))
    expected = {}
    for r in panel.itertuples(index=False):
        expected[(r.region_id, r.year)] = (r.countrycode, r.country, r.region, *[getattr(r, m) for m in MEASURES], r.vintage)
    for (f, n) in sorted(rows):
        rid, _country, code, region, year, *ms = rows[(f, n)]
        expected[(rid, year)] = (code, names.get(code), region, *ms, 12)
    table = str(tmp_path / "panel")
    first = {(r.region_id, r.year): tuple(r)[1:] for r in ingest.upsert_delivery(spark, data_dir(sf), table).collect()}
    again = ingest.upsert_delivery(spark, data_dir(sf), table)
    assert again.count() == len(first)
    assert set(first) == set(expected)
    for k, v in expected.items():
        g = first[k]
        g = g[:3] + g[4:]
        for a, b in zip(g, v):
            if isinstance(b, float) and math.isnan(b):
                b = None
            assert (a is None and b is None) or _eq(a, b) or (isinstance(a, float) and math.isclose(a, b)), (k, g, v)
    second = {(r.region_id, r.year): tuple(r)[1:] for r in again.collect()}
    assert second == first
    assert again.groupBy("region_id", "year").count().where(F.col("count") > 1).count() == 0


def test_line_with_very_many_quoted_fields_is_quarantined(spark):
    # Made up: a header and a line with far more fields than it.
    lines = [("f", 1, "region_id,year,rgdpe"), ("f", 2, ",".join(['"a,b"'] * 50_000)), ("f", 3, '7,1990,"1.5"')]
    found = {r.line_no: r for r in dv.classify(spark.createDataFrame(lines, "file string, line_no bigint, line string")).collect()}
    assert found[2].kind == "quarantined" and found[2].reason == "field count differs from header"
    assert found[3].kind == "row" and found[3].rgdpe == 1.5


def test_upsert_follows_a_changed_source_and_keeps_earlier_results(spark, tmp_path):
    source = data_dir("sf0.001")
    for name in ("countries", "panel_lines"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    panel = spark.read.parquet(f"{source}/econ_panel.parquet")
    panel.write.parquet(f"{tmp_path}/econ_panel.parquet")
    total = F.sum(F.when(F.col("vintage") < 12, F.col("rgdpe")))
    first = ingest.upsert_delivery(spark, str(tmp_path))
    before = first.agg(total).first()[0]
    panel.withColumn("rgdpe", F.col("rgdpe") * 2).write.mode("overwrite").parquet(f"{tmp_path}/econ_panel.parquet")
    second = ingest.upsert_delivery(spark, str(tmp_path))
    assert math.isclose(second.agg(total).first()[0], 2 * before, rel_tol=1e-9)
    assert math.isclose(first.agg(total).first()[0], before, rel_tol=1e-9)


def test_csv_file_gives_the_rows_of_its_table(spark, tmp_path):
    panel = spark.read.parquet(f"{data_dir('odd')}/econ_panel.parquet")
    columns = ["region_id", "country", "countrycode", "region", "year", *MEASURES]
    panel.select("vintage", *reversed(columns)).write.option("header", True).option("escape", '"').option("nullValue", "NA").csv(str(tmp_path / "csv"))
    plain = [F.nanvl(c, F.lit(None).cast("double")).alias(c) if c in MEASURES else F.col(c) for c in columns if c not in dv.TEXT_COLUMNS]
    found = dv.read_panel_csv(spark, str(tmp_path / "csv"))
    assert found.columns == [*columns, "vintage", "loaded_at"]
    assert sorted(map(str, found.select(plain).collect())) == sorted(map(str, panel.select(plain).collect()))


def test_csv_files_of_different_layouts(spark, tmp_path):
    # Made-up files: text with blanks, quotes, commas and line breaks; "NA" is a name, but a missing number.
    (tmp_path / "a.csv").write_text('region_id,country,year,rgdpe\n1," Land, ""Upper""\nwest ",1990.0,1.5\n2,NA,1991,NA\n', "utf-8")
    (tmp_path / "b.csv").write_text('rgdpe,extra,year,country,region_id\n2e3,x,1992,"",3\n#N/A,y,1993,,4\n', "utf-8")
    found = ingest.load_panel_csv(spark, str(tmp_path), str(tmp_path / "out" / "table"))
    assert found.columns == ["region_id", *dv.TEXT_COLUMNS, "year", *MEASURES]
    rows = {r.region_id: (r.country, r.year, r.rgdpe, r.pop) for r in found.collect()}
    assert rows == {1: (' Land, "Upper"\nwest ', 1990, 1.5, None), 2: ("NA", 1991, None, None), 3: ("", 1992, 2000.0, None), 4: (None, 1993, None, None)}
    assert dv.read_panel_csv(spark, str(tmp_path / "a.csv")).count() == 2


def test_delivery_impact_matches_growth_of_both_panels(spark):
    sf = "odd"
    rows, _, _ = _py_parse([(r.file, r.line_no, r.line) for r in _lines(spark, sf).collect()])
    column = 5 + MEASURES.index("rgdpe")
    delivered = {(rows[k][0], rows[k][4]): rows[k][column] for k in sorted(rows)}
    before = {(r.region_id, r.year): None if r.rgdpe is None or math.isnan(r.rgdpe) else r.rgdpe for r in duck(CURATE_PANEL_SQL, sf).itertuples()}
    after = before | delivered

    def growth(panel):
        keys, found = sorted(panel), {}
        for previous, key in zip([(None, None), *keys], keys):
            old = panel[previous] if previous[0] == key[0] else None
            found[key] = ((panel[key] / old - 1) * 100 if old and panel[key] is not None else None, previous if previous[0] == key[0] else None)
        return found

    old, new = growth(before), growth(after)
    expected = {
        k: ("growth_only" if k not in delivered else "revised" if k in before else "new", before.get(k), after[k], old.get(k, (None,))[0], new[k][0])
        for k in after
        if k in delivered or new[k][1] in delivered
    }
    found = {(r.region_id, r.year): tuple(r)[2:] for r in ingest.delivery_impact_report(spark, data_dir(sf)).collect()}
    assert set(found) == set(expected)
    for k, row in expected.items():
        assert all(a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(found[k], row)), (k, found[k], row)


def plain_log(panel, rows, kinds):
    """The delivery log by applying each file in turn to a dictionary."""
    log = []
    for seq, file in enumerate(sorted({f for f, _ in kinds}), 1):
        mine = {(rows[k][0], rows[k][4]): rows[k][5:] for k in sorted(rows) if k[0] == file}
        new, same = sum(k not in panel for k in mine), sum(panel.get(k) == v for k, v in mine.items())
        panel |= mine
        sorts = [sum(f == file and kind == sort for (f, _), kind in kinds.items()) for sort in ("row", "quarantined")]
        log.append((file, seq, *sorts, new, len(mine) - new - same, same, len(panel)))
    return log


def plain_panel(sf):
    clean = [[None if isinstance(v, float) and math.isnan(v) else v for v in r] for r in duck(f"SELECT region_id, year, {', '.join(MEASURES)} FROM ({CURATE_PANEL_SQL})", sf).itertuples(index=False)]
    return {(r[0], r[1]): tuple(r[2:]) for r in clean}


def test_log_of_the_given_deliveries(spark, tmp_path):
    rows, _, kinds = _py_parse([(r.file, r.line_no, r.line) for r in _lines(spark, "sf0.01").collect()])
    found = ingest.apply_deliveries(spark, data_dir("sf0.01"), str(tmp_path))
    assert sorted(map(tuple, found.collect())) == plain_log(plain_panel("sf0.01"), rows, kinds)


def test_a_clustered_table_skips_other_regions(spark, tmp_path):
    rows = spark.range(200_000).selectExpr("(id * 7919) % 1000 AS region_id", "id AS x").repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows share a file
    try:
        found = write_table(rows, str(tmp_path / "t"), cluster_by=["region_id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = [pq.ParquetFile(path) for path in (tmp_path / "t").glob("*.parquet")]
    groups = [f.metadata.row_group(i).column(0).statistics for f in files for i in range(f.metadata.num_row_groups)]
    assert len(groups) >= 4 and sum(s.min <= 500 <= s.max for s in groups) == 1
    assert found.where("region_id = 500").count() == 200

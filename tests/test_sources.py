"""Sources: CSV uploads, mixed encodings, workbooks, row caps, named datasets, part unions."""

import io
import os
import tempfile
import zipfile

import pytest

from tablescope.plans import retail as retail_plans
from tablescope.plans import rides as ride_plans
from tablescope.plans import transactions as txn_plans
from tablescope.sources import database, datasets


def write(path, data: bytes):
    with open(path, "wb") as fh:
        fh.write(data)


def _xlsx(sheets, shared=None):
    buf = io.BytesIO()
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets>' + "".join(
            f'<sheet name="S{i}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i in range(len(sheets)))
            + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
                       f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml" Type="ws"/>'
                       for i in range(len(sheets))) + "</Relationships>")
        if shared:
            z.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        for i, body in enumerate(sheets):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()


def test_row_cap_only_on_unbounded_selects():
    assert database.looks_unbounded("SELECT * FROM t")
    assert not database.looks_unbounded("SELECT * FROM t LIMIT 5")
    assert not database.looks_unbounded("select top 10 * from t")
    assert not database.looks_unbounded("SELECT COUNT(*) FROM t")
    assert database.capped_query("SELECT a FROM t;", 100) == "SELECT * FROM (SELECT a FROM t) capped LIMIT 100"
    assert database.capped_query("SELECT a FROM t", None) == "SELECT a FROM t"


def test_catalog_replaces_ids_and_marks_last_active(spark):
    cat = datasets.DatasetCatalog()
    a = spark.createDataFrame([(1, "x"), (None, None)], "n int, s string")
    cat.load("a", a)
    cat.load("b", spark.createDataFrame([(1.5,)], "v double"))
    cat.load("a", spark.createDataFrame([(2, "y"), (2, "y")], "n int, s string"))
    rows = {r["dataset_id"]: r for r in cat.summaries().collect()}
    assert set(rows) == {"a", "b"}
    assert rows["a"]["n_rows"] == 2 and rows["a"]["duplicate_rows"] == 1 and rows["a"]["is_active"]
    assert not rows["b"]["is_active"]
    assert spark.table("a").count() == 2


def test_union_by_name_fills_absent_columns(spark):
    p1 = spark.createDataFrame([(1, "a", 1.0)], "k int, s string, v double")
    p2 = spark.createDataFrame([(2, 2.0)], "k int, v double")
    p3 = spark.createDataFrame([(3.0, "c", 3), (3.0, "c", 3)], "v double, s string, k int")
    out = datasets.union_parts([p1, p2, p3])
    assert out.columns == ["k", "s", "v"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", 1.0), (2, None, 2.0), (3, "c", 3.0), (3, "c", 3.0)]


def test_refresh_publishes_all_charts_together(spark, data_root):
    from tablescope.plans import refresh

    out = tempfile.mkdtemp(prefix="refresh-")
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "invoice_lines.parquet"))
    charts = refresh.retail_charts(lines)
    first = {r["chart"]: r["rows"] for r in refresh.publish_refresh(spark, charts, out).collect()}
    want = {r["chart"]: r["rows"] for r in refresh.chart_row_counts(charts).collect()}
    assert first == want
    refresh.publish_refresh(spark, {"only": lines.limit(3)}, out)
    current = refresh.current_refresh(spark, out)
    assert list(current) == ["only"] and current["only"].count() == 3


@pytest.mark.parametrize("table,builder,direct", [
    ("transactions", "transaction_charts", {
        "txn_kpis": lambda t: txn_plans.txn_kpis(txn_plans.txn_filter(t)),
        "txn_by_hour": lambda t: txn_plans.txn_by_hour(txn_plans.txn_filter(t)),
        "txn_records": lambda t: txn_plans.flagged_records(t)}),
    ("rides", "ride_charts", {
        "ride_kpis": lambda r: ride_plans.ride_kpis(r),
        "ride_payment_mix": lambda r: ride_plans.ride_payment_mix(r)}),
    ("invoice_lines", "retail_charts", {
        "retail_mom_growth": lambda x: retail_plans.retail_mom_growth(x),
        "retail_country_mix": lambda x: retail_plans.retail_country_mix(x),
        "retail_customer_spend": lambda x: retail_plans.retail_customer_spend(x)}),
], ids=["transactions", "rides", "retail"])
def test_refresh_charts_equal_direct_reports(spark, data_root, table, builder, direct):
    import oracle
    from tablescope.plans import refresh

    df = spark.read.parquet(os.path.join(data_root, "odd", f"{table}.parquet"))
    charts = getattr(refresh, builder)(df)
    for name, make in direct.items():
        a = oracle.normalise([tuple(r) for r in charts[name].collect()])
        b = oracle.normalise([tuple(r) for r in make(df).collect()])
        assert len(a) == len(b) and all(oracle.close(x, y, 1e-9) for x, y in zip(a, b)), name


def test_database_reads_everything_unless_capped(spark):
    assert database.capped_query("SELECT * FROM t;") == "SELECT * FROM t"
    assert database.capped_query("SELECT * FROM t", 5) == "SELECT * FROM (SELECT * FROM t) capped LIMIT 5"
    with pytest.raises(ValueError):
        database.jdbc_scan(spark, "jdbc:none", "SELECT 1", row_cap=5, partition_column="id")

"""CSV files of changing layouts load into one typed table."""

import csv
import io

from conftest import data_dir
from roadflow.plans.store import TableStore
from roadflow.sources import changing_files, tables


def test_types_quotes_and_missing_columns(spark, scratch):
    # Made up for the test: quoted commas and quotes, CRLF, another column order, a header alone.
    files = spark.createDataFrame([
        ("a.csv", 'id,note,code\n1,"x, ""y""",007\n2,,008\n'),
        ("b.csv", "share,id,seen\r\n0.5,3000000000,2025-01-01 10:00:00\r\n2,4,\r\n"),
        ("c.csv", "ok,id"),
    ], "source_file string, content string")
    store = TableStore(spark, f"{scratch}/store")
    found = {r[0]: tuple(r)[1:] for r in changing_files.load(store, files).collect()}
    assert found == {
        "id": ("bigint", 3, 4, 4), "note": ("string", 1, 1, 1), "code": ("string", 1, 2, 2),
        "share": ("double", 1, 2, 2), "seen": ("timestamp", 1, 1, 1), "ok": ("string", 1, 0, 0),
    }
    rows = store.read(changing_files.TABLE).orderBy("id").select("source_file", "id", "note", "code", "share").collect()
    assert [tuple(r) for r in rows] == [
        ("a.csv", 1, 'x, "y"', "007", None), ("a.csv", 2, None, "008", None),
        ("b.csv", 4, None, None, 2.0), ("b.csv", 3000000000, None, None, 0.5),
    ]


def test_counts_match_a_csv_reader(spark, scratch):
    files = tables.delivered_files(spark, data_dir("sf0.001"))
    seen, n_files = {}, {}
    for row in files.collect():
        header, *lines = csv.reader(io.StringIO(row["content"]))
        for i, name in enumerate(header):
            n_files[name] = n_files.get(name, 0) + 1
            seen.setdefault(name, []).extend(x[i] for x in lines if x[i])
    found = changing_files.load(TableStore(spark, f"{scratch}/store"), files).collect()
    assert {(r[0], *r[2:]) for r in found} == {(n, n_files[n], len(v), len(set(v))) for n, v in seen.items()}

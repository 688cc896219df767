"""The filter audit against following every document through every order in SQL."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from tabreg.llm.filter_audit import FILTER_INTERACTIONS_SQL, filter_interactions

DOCUMENTS = "doc_id long, text string, source string, mask string, part int"


def made_up_documents():
    """Invented texts at the edges of each filter, with copies and odd rows."""
    many = " ".join(f"word{i}" for i in range(200))
    texts = [many, many, many + " word1", " ".join(["same", "other"] * 150), "tab\tand space\x0b" * 70,
             "A" + "b" * 49, "A" + "b" * 48, "costs 5 $", "", None, "", " \n ", "É" * 100 + " ABC"]
    rows = [(i, t, ["web", "books", None, ""][i % 4], "x", i) for i, t in enumerate(texts * 2)]
    return rows + [(3, many, "web", None, None), (None, many, "web", None, None), (None, "alone", None, None, None),
                   (rows[0])]


@pytest.fixture(params=["made up", "table", "odd", "empty"])
def folder(request, spark, data_root, tmp_path):
    if request.param in ("table", "odd"):
        return f"{data_root}/{'sf0.001' if request.param == 'table' else 'odd'}"
    full = request.param == "made up"
    labels = [(0, 1, 0), (1, 0, 1), (2, None, 1), (2, 1, None), (5, 1, 0), (99, 1, 1), (None, 1, 1)]
    spark.createDataFrame(made_up_documents() if full else [], DOCUMENTS).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels if full else [], "doc_id long, quality int, toxic int").coalesce(
        1).write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_counts(spark, folder):
    con = duckdb.connect()
    for name in ("documents", "labels"):
        path = Path(folder, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    want = con.execute(FILTER_INTERACTIONS_SQL).fetchall()
    got = [tuple(r) for r in filter_interactions(spark, folder).collect()]
    assert sorted(got) == sorted(want)
    assert len({r[0] for r in got}) * 600 == len(got)

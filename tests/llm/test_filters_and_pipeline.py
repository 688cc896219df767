"""License scan against searching words; quality and severity on held-out labels;
the whole pipeline."""

from __future__ import annotations

import re

import numpy as np
import pytest

import corpus_pipeline
from tabreg.llm import license_scan, severity, weak_quality
from tabreg.sources.tables import read_table

SCHEMA = "doc_id long, text string, row string, place int, votes string, n_chars long"
NOTICE = ("Permission is hereby granted, free of charge, to any PERSON obtaining a copy of this "
          "nice software and associated documentation files")
# Made-up texts with license names in odd places, nulls, repeats and long texts.
TEXTS = ["MIT License", "mit, licensed", "the Apache\nLicense CC-BY 4.0 cc by", None, "", " . ", "cc",
         "GNU General Public License; gnu general public licence", NOTICE, "mit mit license license",
         "Î apache license é", "cc " * 3000 + "by", NOTICE.replace("charge", "cost") + " MIT license",
         "a person of the software", "mit license " * 4]


@pytest.fixture(params=["made up", "table", "empty"])
def folder(request, spark, data_root, tmp_path):
    if request.param == "table":
        return f"{data_root}/odd"
    rows = [(i, t, "r", None, None, len(t or "")) for i, t in enumerate(TEXTS)] if request.param == "made up" else []
    spark.createDataFrame(rows + rows[:2] + [(None, *r[1:]) for r in rows[:1]], SCHEMA).repartition(
        3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, None, None), (None, 1, 1), (2, 0, 0)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_license_names(spark, folder):
    want = []
    for doc, text in read_table(spark, folder, "documents").select("doc_id", "text").collect():
        words = re.findall(license_scan.WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places, labels = [], set()
        for phrase, label in license_scan.NAMES.items():
            name = phrase.split()
            found = [i for i in range(len(words)) if words[i:i + len(name)] == name]
            places += found
            labels |= {label} if found else set()
        want.append((str(doc), len(words), len(places), str(min(places, default=None)),
                     str(max(places, default=None)), ",".join(sorted(labels))))
    rows = license_scan.license_report(spark, folder).collect()
    assert sorted((str(r[0]), r[1], r[2], str(r[3]), str(r[4]), r[5]) for r in rows) == sorted(want)
    assert all(set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} and 0 <= r.score <= 1 for r in rows)


def test_license_notices_survive_changed_words(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    labels = {r.doc_id: r.labels for r in license_scan.scan_licenses(docs).collect()}
    assert labels[8] == "mit-notice" and labels[12] == "mit,mit-notice" and labels[13] == ""


def test_scores_of_odd_texts(spark, folder):
    docs = read_table(spark, folder, "documents")
    for job in (weak_quality.quality_scores, severity.severity_scores):
        rows = job(spark, folder).collect()
        assert len(rows) == docs.count()
        assert all(r[1] is not None and r.kept is not None for r in rows)


def test_quality_agrees_with_labels_it_never_saw(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.quality for r in read_table(spark, folder, "labels").collect()}
    rows = weak_quality.quality_scores(spark, folder).collect()
    good, bad = ([r.kept for r in rows if labels.get(r.doc_id) == q] for q in (1, 0))
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.1


def test_severity_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = severity.fit_severity(docs, labels.where("doc_id % 4 > 0"))
    assert (np.diff(model.thresholds) > 0).all()
    rows = docs.select("doc_id", model.score("text").alias("s")).join(
        labels.where("doc_id % 4 = 0"), "doc_id").collect()
    toxic, clean = ([r.s.toxic >= 0.5 for r in rows if r.toxic == t] for t in (1, 0))
    assert np.mean(toxic) > 0.9 and np.mean(clean) < 0.01


def test_accuracies_are_recovered():
    dice = np.random.default_rng(1)
    good = dice.random(20000) < 0.8
    votes = np.column_stack([np.where(dice.random(20000) < np.where(good, 0.02, p), -1, 0) for p in (0.5, 0.6, 0.7)]
                            + [np.where(dice.random(20000) < np.where(good, 0.9, 0.2), 1, 0)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    _, rates, share = weak_quality.label_accuracies(patterns, counts)
    assert abs(share - 0.8) < 0.1 and (np.abs(rates[1, :3] - [0.5, 0.6, 0.7]) < 0.2).all()


def test_stages_keep_and_drop_the_right_documents(spark, data_root):
    """Filters by their labels; the others on documents made up here, in three scripts."""
    folder = f"{data_root}/sf0.1"
    table = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    quality, toxicity, near_copies, repeats = (stage for _, stage in corpus_pipeline.STAGES[:-1])
    judged = table.join(labels, "doc_id").select("doc_id", "quality", "toxic").toPandas().set_index("doc_id")
    for stage, column, wrong in ((quality, "quality", 0), (toxicity, "toxic", 1)):
        kept = {r.doc_id for r in stage(spark, table, folder).select("doc_id").collect()}
        stays = judged.index.isin(kept)
        assert stays[judged[column] == 1 - wrong].mean() > 0.95
        assert stays[judged[column] == wrong].mean() < 0.2

    dice = np.random.default_rng(6)
    letters = ["abcdefgh", "αβγδεζηθ", "的一是不了人我在"]
    texts = [" ".join("".join(dice.choice(list(script), 4)) for _ in range(120)) for script in letters]
    lines = [f"{i} {t} {i}" for i, t in enumerate(texts)]
    docs = spark.createDataFrame(
        list(enumerate([*lines, *(f"{t} more" for t in lines), "short", None])), "doc_id long, text string")
    assert sorted(r.doc_id for r in near_copies(spark, docs, folder).collect()) == [0, 1, 2, 6, 7]
    cut = {r.doc_id: r.text for r in repeats(spark, docs, folder).collect()}
    assert cut == {0: "", 1: "", 2: "", 3: " more", 4: " more", 5: " more", 6: "short", 7: None}


def test_pipeline(spark, folder):
    docs = read_table(spark, folder, "documents")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.dtypes == docs.dtypes
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() <= docs.count()
    assert packed.where("offset + length > 2048").isEmpty()

"""Samples stay near their size however many rows there are."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.llm import severity, weak_quality
from tabreg.llm.samples import bounded_sample, common_parts, sample_limit


def test_size(spark):
    rows = spark.range(50_000)
    assert bounded_sample(rows, 50_000).count() == 50_000
    assert abs(bounded_sample(rows, 10_000, "id").count() - 10_000) < 500
    assert bounded_sample(spark.range(0), 10).count() == 0


@pytest.mark.parametrize("share", [1.0, 0.5, 1e-7, 4e-13])
def test_share_is_exact_at_any_size(share):
    assert sample_limit(share) + (1 << 63) == pytest.approx(share * 2 ** 64, abs=1)


def test_few_of_very_many_rows(spark):
    """Rows whose count is said to be so large that less than one in a million is taken."""
    rows = spark.range(4_000_000)
    got = bounded_sample(rows, 20_000, "id", count=40_000_000_000).where(F.col("id") >= 0).count()
    assert 0 <= got < 15
    assert sample_limit(20_000 / 40_000_000_000) > -(1 << 63) + (1 << 42)


def test_a_fit_without_rows_is_refused(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string")
    labels = docs.select("doc_id", F.lit(1).alias("toxic"))
    for module, fit in ((weak_quality, lambda: weak_quality.fit_quality(docs, 10)),
                        (severity, lambda: severity.fit_severity(docs, labels, 10))):
        monkeypatch.setattr(module, "bounded_sample", lambda rows, *_, **__: rows.where("false"))
        with pytest.raises(ValueError, match="none of 50"):
            fit()


def test_common_parts_are_counted_in_all_texts(spark):
    """Letters held by 12% of the texts are common at 9 of 100, and those held by 6% are not."""
    held = [6 if k % 2 else 12 for k in range(20)]
    texts = spark.createDataFrame(
        [("".join(chr(65 + k) for k, share in enumerate(held) if (i + 7 * k) % 100 < share),) for i in range(3000)],
        "text string").coalesce(1)

    def letters(data, offsets):
        return data.astype(np.uint64), np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))

    assert sorted(common_parts(texts, "text", 100, 9, letters)) == [65 + k for k in range(0, 20, 2)]

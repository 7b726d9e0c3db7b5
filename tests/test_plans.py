"""Physical plan shapes that the reports rely on for scale."""

from __future__ import annotations

import contextlib
import io

from fieldmart.plans import models, reports
from tests.conftest import tables_dir


def _formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_all_birds_prunes_scans_and_has_no_python(spark):
    text = _formatted(models.read_all_birds(spark, tables_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(LOC_ID), IsNotNull(PROJ_PERIOD_ID), IsNotNull(SPECIES_CODE)]" in text
    assert "ENTRY_TECHNIQUE" not in text.split("ReadSchema:")[1].split("\n")[0]
    assert "BroadcastHashJoin" in text or "SortMergeJoin" in text
    assert "Python" not in text and "ArrowEval" not in text


def test_top_states_uses_take_ordered(spark):
    text = _formatted(reports.top_states(models.read_all_birds(spark, tables_dir("sf0.01"))))
    assert "TakeOrderedAndProject" in text


def test_regional_birds_uses_window_group_limit(spark):
    text = _formatted(reports.regional_birds(models.read_all_birds(spark, tables_dir("sf0.01"))))
    assert "WindowGroupLimit" in text


def test_reports_have_no_python(spark):
    birds = models.read_all_birds(spark, tables_dir("sf0.01"))
    for df in (
        reports.count_birds(birds),
        reports.quail(birds),
        reports.top_states(birds),
        reports.regional_birds(birds),
        models.top_birds_by_year(birds),
    ):
        text = _formatted(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_exported_reports_equal_the_reports(spark):
    import tempfile

    out = tempfile.mkdtemp(prefix="reports-", dir="/tmp")
    listing = {r.dataset: (r.path, r.num_rows) for r in reports.export_report_datasets(spark, tables_dir("sf0.01"), out).collect()}
    birds = models.read_all_birds(spark, tables_dir("sf0.01"))
    assert set(listing) == {
        "all_birds", "all_birds_preview", "count_birds", "headline_metrics", "quail",
        "top_states", "regional_birds", "top_toots",
    }
    for name, (path, n) in listing.items():
        assert spark.read.parquet(path).count() == n
    ordered = [tuple(r) for r in spark.read.parquet(listing["count_birds"][0]).collect()]
    assert ordered == [tuple(r) for r in reports.count_birds(birds).collect()]
    for name, fn in (("quail", reports.quail), ("regional_birds", reports.regional_birds)):
        got = sorted(map(tuple, spark.read.parquet(listing[name][0]).collect()), key=str)
        assert got == sorted(map(tuple, fn(birds).collect()), key=str)
    assert listing["all_birds"][1] == birds.count()
    assert listing["all_birds_preview"][1] == min(600, birds.count())

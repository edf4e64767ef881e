"""Jobs that leave tables behind: what they write, replace, merge and keep out."""

import datetime as dt
import json
from pathlib import Path

import pytest

from textlens.operators import audits
from textlens.plans import articles
from textlens.sources.articles import read_current_table, upsert_current_articles
from textlens.sources.stages import versions
from textlens.sources.tables import SCHEMAS
from textlens.streaming.articles import incremental_reports

T0 = dt.datetime(2026, 1, 1, 9)


def _deliveries(spark, *rows):
    data = [(key, f"{key}.txt", body, "p", "en", T0, T0 + dt.timedelta(hours=hour)) for key, body, hour in rows]
    names = "article_id long, file_path string, body string, publisher string, lang string, written_at timestamp, arrived_at timestamp"
    return spark.createDataFrame(data, names)


def _written(folder):
    lines = [line for part in Path(folder, "reports").glob("part-*") for line in part.read_text().splitlines()]
    return [json.loads(line) for line in lines]


def test_later_deliveries_merge_into_current_table(spark, tmp_path):
    table = str(tmp_path / "current")
    upsert_current_articles(spark, _deliveries(spark, (1, "a", 2), (2, "b", 1)), table)
    Path(table, "v=1").mkdir()  # a run that died before it finished
    upsert_current_articles(spark, _deliveries(spark, (1, "old", 1), (2, "new", 3), (2, "new", 3)), table)
    rows = {row.article_id: (row.body, row.versions, row.copies) for row in read_current_table(spark, table).collect()}
    assert rows == {1: ("a", 2, 2), 2: ("new", 2, 3)}


def test_incremental_reports_follow_current_versions(spark, tmp_path):
    root, drop, out = (str(tmp_path / name) for name in ("tables", "drop", "out"))
    for name in ("sentence_predictions", "entity_spans"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")

    def deliver(*rows):
        _deliveries(spark, *rows).coalesce(1).write.mode("append").parquet(drop)
        found = incremental_reports(spark, drop, root, out).collect()
        return {row.article_id: (row.batch, row.outcome) for row in found}

    first = {1: (0, "quarantined"), 2: (0, "blank"), 3: (0, "quarantined")}
    assert deliver((1, "Some words here.", 5), (2, " ", 5), (3, "Other words.", 5)) == first
    assert deliver((1, "An older text.", 1), (2, "Now it has words.", 6)) == first | {2: (1, "quarantined")}


def test_delivery_audit_counts_copies_and_edits(spark):
    rows = [(1, "a", 1), (1, "a", 1), (1, "b", 2), (1, "b", 2), (2, None, 1), (2, "c", 30)]
    (first, second) = sorted(audits.delivery_audit(_deliveries(spark, *rows)).collect())
    assert (first.files, first.articles, first.duplicate_rows, first.late_files, first.edited) == (5, 2, 2, 0, 2)
    assert (second.files, second.articles, second.duplicate_rows, second.late_files, second.edited) == (1, 1, 0, 1, 1)

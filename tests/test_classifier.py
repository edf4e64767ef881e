"""The tone classifier on held-out articles, from their text alone."""

import json
import shutil
from pathlib import Path

from textlens.plans import articles
from textlens.session import work_dir


def test_classifier_beats_the_most_common_label(spark, data_dir, tmp_path):
    for name in ("articles", "tone_labels"):
        shutil.copy(f"{data_dir}/sf0.1/{name}.parquet", tmp_path)
    rows = articles.train_tone_classifier(spark, str(tmp_path))
    assert rows.where("tone not in ('Positive', 'Neutral', 'Negative') or confidence not between 0 and 1").isEmpty()
    assert rows.count() == articles.clean_articles(spark, str(tmp_path)).count()
    runs = Path(work_dir(spark).removeprefix("file:"), "train_tone_classifier").glob("run-*/metrics/part-*")
    metrics = [json.loads(line) for part in runs for line in part.read_text().splitlines()][-1]
    assert metrics["holdout_accuracy"] >= metrics["holdout_baseline"] + 0.1

"""Refreshing the resume index and ranking listed skills. All resumes are made up for the tests."""

import datetime as dt
import re

from textlens.operators import index_refresh, skills
from textlens.plans import retrieval

T0 = dt.datetime(2026, 1, 1)
FILES = "file_id long, path string, content binary, modified_at timestamp"


def _file(key, text, hours=0):
    return key, f"{key}.pdf", bytearray(text.encode()), T0 + dt.timedelta(hours=hours)


def _model(refused):
    """A model that fails on texts with the word ``refused``."""

    def factory():
        def embed(texts):
            assert not any(refused in text for text in texts)
            return [[1.0] * 32 for _ in texts]

        return embed

    return factory


def test_refresh_embeds_only_what_changed(spark):
    files = [_file(1, "old one"), _file(2, "new two", 5), _file(3, "new three\x0cpage"), _file(4, "%PDF-old")]
    stored = [
        (11, 1, 0, 0, "old", [0.5] * 32, T0),
        (12, 1, 0, 0, None, [0.5] * 32, T0 - dt.timedelta(hours=9)),
        (21, 2, 0, 0, "old", [0.5] * 32, T0),
        (41, 4, 0, 0, "old", [0.5] * 32, T0 + dt.timedelta(hours=9)),
        (51, 5, 0, 0, "gone", [0.5] * 32, T0),
    ]
    schema = "chunk_id long, file_id long, page int, chunk_pos int, text string, embedding array<float>, embedded_at timestamp"
    files, index = spark.createDataFrame(files, FILES), spark.createDataFrame(stored, schema)
    made = index_refresh.refresh_index(files, index, _model("old")).collect()
    first = spark.createDataFrame(made, schema + ", action string")
    rows = sorted((row.file_id, row.page, row.text or "", row.action) for row in first.collect())
    assert rows == [
        (1, 0, "", "kept"), (1, 0, "old", "kept"), (2, 0, "new two", "rebuilt"),
        (3, 0, "new three", "rebuilt"), (3, 1, "page", "rebuilt"),
    ]
    again = index_refresh.refresh_index(files, first.drop("action"), _model("")).collect()
    assert sorted((row.file_id, row.page, row.text or "") for row in again) == [row[:3] for row in rows]
    assert {row.action for row in again} == {"kept"}


def test_refresh_of_the_tables(spark, data_dir, tmp_path):
    root, out = f"{data_dir}/sf0.001", str(tmp_path / "index")
    stale = {row.file_id for row in retrieval.stale_resume_index(spark, root).collect()}
    first = retrieval.refresh_resume_index(spark, root, out=out).collect()
    readable = {row.file_id for row in retrieval.extract_pages(spark, root).collect()}
    assert {row.file_id for row in first} <= readable
    assert not stale & {row.file_id for row in first if row.action == "kept"}
    again = retrieval.refresh_resume_index(spark, root, _model(""), out).collect()
    assert sorted(map(str, (row[:4] for row in again))) == sorted(map(str, (row[:4] for row in first)))
    assert {row.action for row in again} == {"kept"}


def plain_skills(pages):
    listed, texts = {}, {}
    for file, page, text in sorted(pages):
        texts.setdefault(file, []).append(text.lower())
        inside = False
        for line in text.split("\n"):
            line = line.strip()
            if inside and line.startswith("-"):
                if skill := line[1:].strip().lower():
                    listed.setdefault(file, {}).setdefault(skill, len(listed[file]) if file in listed else 0)
            else:
                inside = line.lower() == "skills:"
    rows = []
    for file, found in listed.items():
        counts = {}
        for skill in found:
            whole = re.compile(rf"(?<![^\W_]){re.escape(skill)}(?![^\W_])")
            counts[skill] = sum(len(whole.findall(text)) for text in texts[file])
        ranked = sorted(found, key=lambda skill: (-counts[skill], found[skill]))[:5]
        rows += [(file, i + 1, skill, counts[skill]) for i, skill in enumerate(ranked)]
    return rows


def test_top_skills_equal_a_plain_version(spark, data_dir):
    odd = [
        (1, 0, "Skills:\n- SQL\n-  \n-Go\n\n- Rust\nsql, go-go, gopher"),
        (1, 1, "  SKILLS: \r\n\t- c++\n- sql\nc++c++ x.c++"),
        (2, 0, "Skills:\nnone\n- a"),
        (3, 0, "My skills:\n- a"),
        (4, 0, "Skills:\n" + "- many \\E (words)\n" * 20_000),
        (5, 0, "- a\nskills:"),
        (6, 0, ""),
    ]
    pages = spark.createDataFrame(odd, "file_id long, page int, text string")
    assert sorted(map(tuple, skills.top_skills(pages).collect())) == sorted(plain_skills(odd))
    for name in ("sf0.001", "odd"):
        pages = [tuple(row) for row in retrieval.extract_pages(spark, f"{data_dir}/{name}").collect()]
        found = retrieval.resume_top_skills(spark, f"{data_dir}/{name}").collect()
        assert sorted(map(tuple, found)) == sorted(plain_skills(pages)) and found

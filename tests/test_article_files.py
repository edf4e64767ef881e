"""Reports on a folder of text files."""

import pytest
from textlens.sources.articles import read_article_files

TEXT = (
    "The old harbour opened again after a wonderful and very happy year of repairs by the town of Fairhaven. "
    "Many sailors came to the harbour with their boats and bread and thanked the town for the good work. "
    "Boats carry bread and salt over the calm sea every single morning before the sun comes up again. "
    "The town will keep the harbour open for boats and sailors through the long winter."
)
FILES = {
    "7.txt": TEXT,
    "8.txt": TEXT.replace(". ", ".\r\n\r\n"),
    "9.txt": "",
    "10.txt": "  \r\n\t",
    "sub/11.txt": "Too short.",
    "notes.md": TEXT,
    "named.txt": TEXT,
}


@pytest.fixture
def folder(tmp_path):
    for name, text in FILES.items():
        path = tmp_path / "drop" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    (tmp_path / "drop" / "12.txt").write_bytes(b"caf\xe9")
    return tmp_path


@pytest.fixture(scope="module")
def lists(spark):
    lexicon = spark.createDataFrame([("wonderful", "positive"), ("happy", "positive"), ("bad", "negative")], "term string, polarity string")
    names = spark.createDataFrame([("Fairhaven", "GPE"), ("boats", "PRODUCT")], "entity_name string, label string")
    return lexicon, names


def test_files_are_read_whole(spark, folder):
    rows = {row.file_path.split("/drop/")[1]: row for row in read_article_files(spark, str(folder / "drop")).collect()}
    assert set(rows) == {*FILES, "12.txt"} - {"notes.md"}
    assert all(rows[name].body == text for name, text in FILES.items() if name in rows)
    assert rows["12.txt"].body == "caf�" and rows["sub/11.txt"].publisher == "sub"
    assert rows["sub/11.txt"].article_id == 11

"""JSON text and the log of failed checks, against Python's json module."""

import json

from pyspark.sql import functions as F

from textlens.functions.json_text import json_text

VALUE = {
    "words": [("tide", 3), ('q"uo\\te', 1), (None, 0)],
    "text": "é  \x7f\x00😀\n\r\t\b\f/ end",
    "names": {"PERSON": ["Ötzi"], "GPE": []},
    "score": {"score": -0.01, "level": None},
    "empty": [],
    "flag": True,
}
SCHEMA = (
    "words array<struct<word:string,count:bigint>>, text string, names map<string,array<string>>, "
    "score struct<score:double,level:string>, empty array<string>, flag boolean"
)


def test_json_text_equals_the_library(spark):
    df = spark.createDataFrame([tuple(VALUE.values()), (None,) * 6], SCHEMA)
    made = df.select([json_text(F.col(field.name), field.dataType).alias(field.name) for field in df.schema]).collect()
    plain = VALUE | {"words": [{"word": word, "count": count} for word, count in VALUE["words"]]}
    plain["names"] = dict(sorted(plain["names"].items()))
    assert made[0].asDict() == {name: json.dumps(value) for name, value in plain.items()}
    assert set(made[1]) == {"null"}

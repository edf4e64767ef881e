"""Skills that resumes list, ranked by how often the resume mentions them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textlens.functions.text import literal_pattern, strip_ws

TOP_SKILLS = 5
# The lines that start with a dash right below a line that reads "skills:". Possessive
# repetition keeps lists of any length off the stack.
_LIST = r"(?<![^\n])skills:\n((?:-[^\n]*+\n)++)"
_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"


def listed_skills(text: Column) -> Column:
    """The skills of a page in order, lower-case, repeated ones included."""
    lines = F.transform(F.split(F.lower(text), "\n", -1), strip_ws)
    lists = F.regexp_extract_all(F.concat(F.array_join(lines, "\n"), F.lit("\n")), F.lit(_LIST), F.lit(1))
    # Each list ends in a line feed, and what follows it is empty.
    skills = F.transform(F.split(F.array_join(lists, ""), "\n"), lambda line: strip_ws(F.substr(line, F.lit(2))))
    return F.filter(skills, lambda skill: skill != "")


def count_mentions(text: Column, phrase: Column) -> Column:
    """How often ``text`` has ``phrase`` with no letter or digit at either end, from the left without overlap."""
    whole = F.concat(F.lit(f"(?<!{_LETTER_OR_DIGIT})"), literal_pattern(phrase), F.lit(f"(?!{_LETTER_OR_DIGIT})"))
    return F.regexp_count(text, whole)


def top_skills(pages: DataFrame, k: int = TOP_SKILLS) -> DataFrame:
    """``file_id, rank, skill, mentions``: the ``k`` listed skills that each file mentions most.

    ``pages`` has ``file_id, page, text``. Skills are read off lists under the heading "Skills:" and
    counted in all pages of the file, the lists included. Ties go to the skill that
    is listed first. Files without a listed skill give no rows.
    """
    listed = (
        pages.select("file_id", "page", F.posexplode(listed_skills(F.col("text"))).alias("place", "skill"))
        .groupBy("file_id", "skill")
        .agg(F.min(F.struct("page", "place")).alias("first"))
    )
    # A page meets all skills of its file at once, so its text isn't copied for each of them.
    of_file = listed.groupBy("file_id").agg(F.collect_list(F.struct("first", "skill")).alias("skills"))
    lowered = pages.select("file_id", F.lower("text").alias("text")).join(of_file, "file_id")
    counted = F.transform(
        "skills",
        lambda one: F.struct(
            one["first"].alias("first"), one["skill"].alias("skill"), count_mentions(F.col("text"), one["skill"]).alias("n")
        ),
    )
    mentions = (
        lowered.select("file_id", F.explode(counted).alias("one"))
        .groupBy("file_id", "one.skill", "one.first")
        .agg(F.sum("one.n").cast("bigint").alias("mentions"))
    )
    order = Window.partitionBy("file_id").orderBy(F.desc("mentions"), "first")
    ranked = mentions.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("file_id", "rank", "skill", "mentions")

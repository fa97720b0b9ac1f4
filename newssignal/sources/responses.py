"""Saved search responses: parse JSON bodies into article rows in the JVM.

Each body is parsed with ``from_json`` against a declared schema, in the strict
mode the search service's bodies need: double-quoted strings and valid escapes
only, raw control characters (tabs) allowed inside strings. A body that does not
parse, or that has anything but white space after its closing brace, is
rejected and listed with a reason instead of silently vanishing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newssignal.sources.tables import RESPONSE_ARTICLE_FIELDS

ARTICLE_STRUCT = T.StructType([T.StructField(c, T.StringType()) for c in RESPONSE_ARTICLE_FIELDS])
_CORRUPT = "_corrupt_body"
BODY_SCHEMA = T.StructType([
    T.StructField("articles", T.ArrayType(ARTICLE_STRUCT)),
    T.StructField(_CORRUPT, T.StringType()),
])
JSON_OPTIONS = {
    "allowUnquotedControlChars": "true",
    "allowSingleQuotes": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
}
# A body is one object and nothing else exactly when it can stand both as a value inside another
# object and as the only element of an array: text after it breaks one of the two.
_IN_OBJECT = T.StructType([
    T.StructField("body", T.StructType([])), T.StructField("end", T.IntegerType()), T.StructField(_CORRUPT, T.StringType()),
])
_IN_ARRAY = T.StructType([T.StructField("bodies", T.ArrayType(T.StructType([]))), T.StructField(_CORRUPT, T.StringType())])

REJECT_NOT_JSON = "not_a_json_object"
REJECT_TRAILING = "trailing_text"
REJECT_ARTICLES = "articles_not_an_array_of_objects"


def parsed_bodies(responses: DataFrame) -> DataFrame:
    """Responses with ``articles`` (array or null), ``accepted`` and ``reason``."""
    p = F.from_json("body", BODY_SCHEMA, JSON_OPTIONS)
    df = responses.withColumn("_p", p)
    corrupt = F.col("_p").isNull() | F.col(f"_p.{_CORRUPT}").isNotNull()
    member = F.from_json(F.concat(F.lit('{"body":'), F.col("body"), F.lit(',"end":1}')), _IN_OBJECT, JSON_OPTIONS)
    element = F.from_json(F.concat(F.lit('{"bodies":['), F.col("body"), F.lit("]}")), _IN_ARRAY, JSON_OPTIONS)
    trailing = (
        member[_CORRUPT].isNotNull() | member["end"].isNull() | element[_CORRUPT].isNotNull()
        | (F.coalesce(F.size(element["bodies"]), F.lit(0)) != 1)
    )
    articles = F.col("_p.articles")
    names = F.map_keys(F.from_json("body", T.MapType(T.StringType(), T.StringType()), JSON_OPTIONS))
    no_objects = F.when(articles.isNull(), F.coalesce(F.array_contains(names, "articles"), F.lit(False))).otherwise(
        F.exists(articles, lambda a: a.isNull())
    )
    reason = (
        F.when(corrupt, F.lit(REJECT_NOT_JSON)).when(trailing, F.lit(REJECT_TRAILING))
        .when(no_objects, F.lit(REJECT_ARTICLES))
    )
    return (
        df.withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
        .withColumn("articles", F.when(F.col("accepted"), F.col("_p.articles")))
        .withColumn("n_articles", F.when(F.col("accepted"), F.coalesce(F.size("articles"), F.lit(0))))
        .drop("_p")
    )


def flatten_articles(parsed: DataFrame, keep: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """One row per article object of each accepted body, with its 0-based position."""
    exploded = parsed.where(F.col("accepted")).select(
        *keep, F.posexplode("articles").alias("position", "a")
    )
    return exploded.select(
        *keep, F.col("position").cast("int").alias("position"),
        *[F.col(f"a.{c}").alias(c) for c in RESPONSE_ARTICLE_FIELDS],
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """(response_id, position, eight article fields) for every accepted body."""
    return flatten_articles(parsed_bodies(responses))


def rejected_bodies(responses: DataFrame) -> DataFrame:
    """(response_id, reason, body) of the bodies that are not valid documents."""
    return parsed_bodies(responses).where(~F.col("accepted")).select("response_id", "reason", "body")


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """(source_file, response_id, body) of each ``<response_id>.json`` in a folder and its subfolders.

    Each file is read whole, so a body with line breaks stays one row. Spark doesn't open
    empty files; they are added from its own list of the folder, as empty bodies. The
    result feeds ``parsed_bodies`` like the responses table does.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.json").option("recursiveFileLookup", "true")
        .load(folder)
    )
    filled = files.select(
        F.regexp_replace("_metadata.file_path", "^file:/+", "file:/").alias("source_file"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )
    listed = [(re.sub("^file:/+", "file:/", path),) for path in files.inputFiles() if path.endswith(".json")]
    empty = spark.createDataFrame(listed, "source_file string").join(filled.select("source_file"), "source_file", "left_anti")
    number = F.regexp_extract("source_file", r"([0-9]+)\.json$", 1).try_cast("long")
    return filled.unionByName(empty.withColumn("body", F.lit(""))).select(
        "source_file", number.alias("response_id"), "body"
    )

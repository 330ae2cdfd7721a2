"""Lists of envelopes held as text: landed JSON arrays and archive bodies.

Each text is one landed file or one stored archive; its elements become
rows with their 0-based position.  Element values are typed strictly:
``recordId`` must be a JSON integer, ``ArrivalTimeStamp`` a number and
``data`` a string; anything else, or a missing key, gives null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake import schemas
from loglake.functions.literal import plain_list_text, python_list_text


def strict_json_array(text: Column) -> Column:
    """``text`` when it is a JSON array (strict JSON), else null."""
    is_array = F.coalesce(F.ltrim(text).startswith("[") & F.try_parse_json(text).isNotNull(), F.lit(False))
    return F.when(is_array, text)


def _typed(element: Column) -> list[Column]:
    parsed = F.from_json(element, schemas.ENVELOPE_ELEMENT)
    data_type = F.schema_of_variant(F.try_variant_get(F.try_parse_json(element), "$.data", "variant"))
    return [
        parsed.getField("recordId").alias("recordId"),
        parsed.getField("ArrivalTimeStamp").alias("ArrivalTimeStamp"),
        F.when(data_type == "STRING", parsed.getField("data")).alias("data"),
    ]


def explode_elements(df: DataFrame, elements: Column, keep_unparsed: bool = False) -> DataFrame:
    """One row per element of ``elements``, an array of JSON texts, with ``pos``.

    Rows without an array give no rows, or, with ``keep_unparsed``, one
    row whose ``pos`` and element values are null so that they can be
    counted.  Empty arrays give no rows.
    """
    # Through a generator, so that no later filter reads the texts a second time.
    read = df.withColumn("_read", elements)
    parsed = read.select("*", F.inline(F.array(F.struct(F.col("_read").alias("_elements"))))).drop("_read")
    elements = F.col("_elements")
    source = F.coalesce(elements, F.array(F.lit(None).cast("string"))) if keep_unparsed else elements
    exploded = parsed.select(
        "*", elements.isNotNull().alias("_parsed"), F.posexplode(source).alias("_pos", "_element")
    ).drop("_elements")
    with_pos = exploded.withColumn("pos", F.when(F.col("_parsed"), F.col("_pos").cast("int")))
    return with_pos.select("*", *_typed(F.col("_element"))).drop("_parsed", "_pos", "_element")


def json_arrays(df: DataFrame, text_col: str) -> DataFrame:
    """Elements of texts that are strict JSON arrays (landed responses)."""
    return explode_elements(df, F.from_json(strict_json_array(F.col(text_col)), "array<string>"))


def literal_or_json_arrays(df: DataFrame, text_col: str) -> DataFrame:
    """Elements of texts written as a Python list literal or as JSON
    (archive bodies); an unreadable text keeps one row with null ``pos``.  Only
    texts that the JVM cannot read are handed to Python."""
    text = F.col(text_col)
    # Through a generator, so that each text is read once.
    plain = F.from_json(plain_list_text(text), "array<string>")
    read = df.select("*", F.inline(F.array(F.struct(plain.alias("_plain")))))
    rest = F.from_json(python_list_text(F.when(F.col("_plain").isNull(), text)), "array<string>")
    return explode_elements(read, F.coalesce("_plain", rest), keep_unparsed=True).drop("_plain")

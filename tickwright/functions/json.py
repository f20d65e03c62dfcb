"""JSON documents as Spark variants: strict parsing, typed field access and serialization.

Parsing uses ``try_parse_json``, which is strict about JSON grammar (no single quotes, NaN, leading
zeros or trailing commas) but stops after the first value.  To accept only a payload that is one
complete JSON object, the payload is parsed inside an array followed by a sentinel string: any
trailing content either breaks the array or changes its length.  Duplicate keys resolve to the
later value when ``spark.sql.variant.allowDuplicateKeys`` is on (see :mod:`tickwright.session`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A string no payload carries; it closes the wrapper array in strict parsing.
_SENTINEL = "\u0000tickwright-end-of-payload\u0000"
_SENTINEL_JSON = '"\\u0000tickwright-end-of-payload\\u0000"'
INTEGRAL_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parse_object(payload: Column) -> Column:
    """The payload as a variant when it is exactly one complete JSON object, else null."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("," + _SENTINEL_JSON + "]")))
    complete = ((F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL))
                & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
                & payload.rlike(r"^\s*\{"))
    return F.when(complete, F.try_variant_get(wrapped, "$[0]", "variant"))


def json_type(v: Column, path: str = "$") -> Column:
    """Type name of the value at ``path`` (``STRING``, ``BIGINT``, ``OBJECT<...>``, ``VOID`` for null...)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def get_string(v: Column, path: str) -> Column:
    """The string at ``path``; null when absent, null, or not a string."""
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def get_integer(v: Column, path: str, sql_type: str = "int") -> Column:
    """The integer at ``path`` as ``sql_type``; null when absent, null, not an integer, or out of range."""
    return F.when(json_type(v, path).isin(INTEGRAL_TYPES), F.try_variant_get(v, path, sql_type))


def get_double(v: Column, path: str) -> Column:
    """The number at ``path`` as a double; null when absent, null or not a number."""
    t = json_type(v, path)
    number = t.isin(INTEGRAL_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
    return F.when(number, F.try_variant_get(v, path, "double"))


def get_array(v: Column, path: str) -> Column:
    """The array at ``path`` as ``array<variant>``; null when absent or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def get_object_map(v: Column, path: str) -> Column:
    """The object at ``path`` as ``map<string, variant>``; null when absent or not an object."""
    return F.try_variant_get(v, path, "map<string,variant>")


def member_text(v: Column) -> Column:
    """A value as text: a string as itself, JSON null as null, anything else as compact JSON."""
    t = json_type(v)
    return (F.when(t == "STRING", F.try_variant_get(v, "$", "string"))
            .when(t == "VOID", F.lit(None).cast("string"))
            .otherwise(F.to_json(v)))


def to_compact_json(fields: list[Column], keep_nulls: bool = False) -> Column:
    """Compact JSON object of ``fields`` in their order; null fields left out unless ``keep_nulls``."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false" if keep_nulls else "true"})


def to_pretty_json(value: Column) -> Column:
    """Indented, human-readable JSON of a struct, array or map column."""
    return F.to_json(value, {"pretty": "true", "ignoreNullFields": "false"})


def find_members(spark: SparkSession, docs: DataFrame, name: str, id_col: str = "msg_id",
                 doc_col: str = "doc") -> DataFrame:
    """Every object member called ``name`` at any depth of each document, with its path and depth.

    Returns ``id, path, depth, value, is_first``.  Paths read ``$.teams[0].members[1].name``; depth
    counts the steps; ``is_first`` marks, per document, the match with the smallest depth and then
    the smallest path.  The walk is a recursive query over ``variant_explode``: each step expands
    one level of every document in parallel, so a deep or wide document adds rows, not a task.
    """
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    spark.conf.set("spark.sql.cteRecursionLevelLimit", "-1")
    view = f"json_docs_{uuid.uuid4().hex}"
    docs.select(F.col(id_col).alias("id"), F.col(doc_col).alias("v")).where(F.col("v").isNotNull()) \
        .createOrReplaceTempView(view)
    walked = spark.sql(f"""
        WITH RECURSIVE walk(id, path, depth, key, v) AS (
          SELECT id, '$', 0, CAST(NULL AS STRING), v FROM {view}
          UNION ALL
          SELECT w.id,
                 CASE WHEN e.key IS NULL THEN w.path || '[' || e.pos || ']' ELSE w.path || '.' || e.key END,
                 w.depth + 1, e.key, e.value
          FROM walk w, LATERAL variant_explode(w.v) AS e
        )
        SELECT id, path, depth, v FROM walk WHERE key = '{name.replace("'", "''")}'
    """)
    first = F.min(F.struct("depth", "path")).over(Window.partitionBy("id"))
    return (walked.select(F.col("id").alias(id_col), "path", F.col("depth").cast("int").alias("depth"),
                          member_text(F.col("v")).alias("value"),
                          (F.struct("depth", "path") == first).alias("is_first")))

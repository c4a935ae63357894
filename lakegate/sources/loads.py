"""Landed tables of feeds whose format changes, with one partition per load.

A delivery is read once: lines are parsed, written with the table's column types
and, in the same pass, their own types are gathered.  If these fit, the load is
entered in the table's list of loads and becomes visible.  If a column is new or
wider (whole numbers before, now with cents), the load is written again under the
next format; earlier files stay as they are and are widened when read.  If a
value cannot be kept, the delivery is refused and the table stays as it was.

The list of loads has one small row per load.  It answers which loads a table has
and how many rows it had at any of them without reading the table itself.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from lakegate.session import utc_time
from lakegate.sources.landing import count_files

LOADS_DDL = "load bigint, format int, loaded_at timestamp, files bigint, rows bigint, columns string"
#: Added to every row; a feed may not use these names itself.
AUDIT = ("_loaded_at", "_source_file", "load", "format")
#: Beyond this a double no longer tells whole numbers apart.
EXACT_WHOLE = 1 << 53

Types = dict[str, str]


@dataclass(frozen=True)
class Landing:
    """What became of a delivery: rows appended, or the column that stood
    against it (``"(line)"`` if a line is no JSON object)."""
    accepted: bool
    rows: int = 0
    problem: str | None = None


def load_list(spark: SparkSession, table: str) -> DataFrame:
    """The table's loads: number, format, load time, files, rows and columns."""
    try:
        return spark.read.schema(LOADS_DDL).parquet(f"{table}/loads")
    except AnalysisException:
        return spark.createDataFrame([], LOADS_DDL)


def column_type(delivered: T.DataType) -> str | None:
    """The type of a column that holds such values; lists and objects are kept
    as their JSON text.  Nulls alone tell no type."""
    match delivered:
        case T.NullType():
            return None
        case T.BooleanType():
            return "boolean"
        case T.ByteType() | T.ShortType() | T.IntegerType() | T.LongType():
            return "bigint"
        case T.FloatType() | T.DoubleType() | T.DecimalType():
            return "double"
    return "string"


def delivered_types(observed: str) -> Types | None:
    """Column types from the text that ``schema_of_variant_agg`` gives."""
    if observed == "VOID":
        return {}
    if not observed.startswith("OBJECT<"):
        return None
    ddl = re.sub(r"`(?:[^`]|``)*`|OBJECT<", lambda m: "STRUCT<" if m[0] == "OBJECT<" else m[0], observed)
    fields = T.DataType.fromDDL(ddl).fields if ddl != "STRUCT<>" else []
    return {f.name: kind for f in fields if (kind := column_type(f.dataType))}


def widened(table: Types, delivered: Types) -> tuple[Types, str | None]:
    """The table's columns after a delivery, and the first column that refuses
    it: by its type, or as its name is taken, differs from one of the table only
    in case, or holds both kinds of quotes."""
    names = {name.lower(): name for name in table}
    after = dict(table)
    for name, kind in delivered.items():
        have = table.get(name)
        if name in AUDIT or {"'", '"'} <= set(name) or names.setdefault(name.lower(), name) != name:
            return table, name
        if have is None:
            after[name] = kind
        elif {have, kind} == {"bigint", "double"}:
            after[name] = "double"
        elif have not in (kind, "string"):
            return table, name
    return after, None


def _value(name: str, kind: str) -> Column:
    return F.try_variant_get("line", f"$['{name}']" if '"' in name else f'$["{name}"]', kind)


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _too_long(types: Types) -> Column:
    """A column whose whole numbers a double would change, if any does."""
    found = [F.when(F.abs(_value(n, "decimal(38,0)")) > EXACT_WHOLE, F.lit(n)) for n, k in types.items() if k == "double"]
    return F.max(F.coalesce(*found)) if found else F.max(F.lit(None).cast("string"))


def _ddl(types: Types) -> str:
    return ", ".join(f"{_quoted(name)} {kind}" for name, kind in types.items())


def _types(ddl: str) -> Types:
    return {f.name: f.dataType.simpleString() for f in T.StructType.fromDDL(ddl).fields}


def land(spark: SparkSession, paths: str | Sequence[str], table: str, clock: dt.datetime,
         columns: Types | None = None) -> Landing:
    """Append the JSON Lines of a delivery to ``table``, or refuse it.

    Every row keeps its values and gets the load time and the path of its file.
    A new table takes its column types from ``columns`` and from what is
    delivered.  Numbers with a fraction are kept as the nearest double.  A
    delivery without lines is accepted and makes no load.  One load at a time.
    """
    loads = load_list(spark, table).orderBy("load").collect()
    types, at = (_types(loads[-1].columns), loads[-1].format) if loads else (dict(columns or {}), 1)
    number = loads[-1].load + 1 if loads else 1
    lines = (spark.read.option("recursiveFileLookup", "true").text(paths if isinstance(paths, str) else list(paths))
             .where(F.trim("value") != "")
             .select(F.try_parse_json("value").alias("line"), F.col("_metadata.file_path").alias("_source_file")))

    def gathered(using: Types) -> list[Column]:
        return [F.count("*").alias("rows"), F.count_if(F.isnull("line")).alias("broken"),
                F.schema_of_variant_agg("line").alias("types"), _too_long(using).alias("too_long")]

    def written(using: Types, form: int) -> Row:
        seen = Observation()
        (lines.observe(seen, *gathered(using))
         .select(*[_value(n, k).alias(n) for n, k in using.items()], utc_time(clock).alias("_loaded_at"), "_source_file")
         .write.mode("overwrite").parquet(f"{table}/rows/format={form}/load={number}"))
        return Row(**seen.get)

    # Without any known column there is nothing to write yet.
    seen = written(types, at) if types else lines.agg(*gathered(types)).first()
    if not seen.rows:
        return Landing(True)
    delivered = None if seen.broken else delivered_types(seen.types)
    if delivered is None:
        return Landing(False, problem="(line)")
    after, problem = widened(types, delivered)
    if problem is None and after != types:
        problem = next((n for n, k in types.items() if k == "bigint" and after[n] == "double" and loads and not
                        read_loads(spark, table).where(F.abs(_quoted(n)) > EXACT_WHOLE).isEmpty()), None)
        if problem is None:
            at += bool(loads)
            seen = written(after, at)
    problem = problem or seen.too_long
    if problem is not None:
        return Landing(False, problem=problem)
    spark.createDataFrame([(number, at, clock.replace(tzinfo=clock.tzinfo or dt.timezone.utc), count_files(spark, paths),
                            seen.rows, _ddl(after))], LOADS_DDL).coalesce(1).write.mode("append").parquet(f"{table}/loads")
    return Landing(True, seen.rows)


def read_loads(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """The table's rows, or those it had after load ``version``, each with its
    ``load``.  Columns are those of the newest format; rows from before a column
    came have null there.  Only the partitions of the wanted loads are read."""
    loads = load_list(spark, table)
    if version is not None:
        loads = loads.where(F.col("load") <= version)
    formats = (loads.groupBy("format").agg(F.min("load").alias("first"), F.max("load").alias("last"),
                                           F.max_by("columns", "load").alias("columns")).orderBy("format").collect())
    if not formats:
        raise ValueError(f"{table} has no load" + ("" if version is None else f" up to {version}"))
    newest = _types(formats[-1].columns)

    def rows_of(form: Row) -> DataFrame:
        have = _types(form.columns)
        rows = (spark.read.schema(f"{form.columns}, _loaded_at timestamp, _source_file string, load bigint")
                .parquet(f"{table}/rows/format={form.format}").where(F.col("load").between(form.first, form.last)))
        values = [(F.col(_quoted(n)) if n in have else F.lit(None)).cast(kind).alias(n) for n, kind in newest.items()]
        return rows.select(*values, "_loaded_at", "_source_file", "load")

    return reduce(DataFrame.union, map(rows_of, formats))


def version_at(spark: SparkSession, table: str, moment: dt.datetime) -> int | None:
    """The last load of up to ``moment``, from the list of loads alone."""
    return load_list(spark, table).where(F.col("loaded_at") <= utc_time(moment)).agg(F.max("load")).first()[0]


def rows_at(spark: SparkSession, table: str, version: int) -> int:
    """Rows that the table had after load ``version``, from the list of loads alone."""
    return load_list(spark, table).where(F.col("load") <= version).agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]

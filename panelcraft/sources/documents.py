"""Document collections: reads of the default or a named collection, with
per-read options merged over the session's connection defaults.

Two stores are supported behind one interface:

* ``mongodb`` - a MongoDB deployment through the MongoDB Spark connector
  (its jar is supplied at deployment); options pass straight through.
* ``json`` - collections exported as JSON Lines folders, one folder per
  collection at ``<connection.uri>/<database>/<collection>``.

Session defaults use the connector's own setting names
(``spark.mongodb.read.connection.uri``, ``.database``, ``.collection``); the
store is chosen by ``spark.panelcraft.documents.format`` (default mongodb).
Fields arrive as the store infers them and are conformed to a table schema
by name, nested structs and arrays of structs included.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

READ_PREFIX = "spark.mongodb.read."
FORMAT_KEY = "spark.panelcraft.documents.format"
CONNECTION_KEYS = ("connection.uri", "database", "collection")

# Timestamps keep their microseconds in JSON exports.
MICROS_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_options(spark: SparkSession, overrides: Mapping[str, str] | None = None) -> dict[str, str]:
    """Session connection defaults with per-read options laid over them."""
    merged = {}
    for key in CONNECTION_KEYS:
        value = spark.conf.get(READ_PREFIX + key, None)
        if value:
            merged[key] = value
    merged.update({k: v for k, v in (overrides or {}).items() if v is not None})
    return merged


def _collection_path(options: Mapping[str, str]) -> str:
    missing = [k for k in CONNECTION_KEYS if not options.get(k)]
    if missing:
        raise ValueError(f"collection options lack {', '.join(missing)}")
    return f"{options['connection.uri'].rstrip('/')}/{options['database']}/{options['collection']}"


def read_collection(
    spark: SparkSession,
    options: Mapping[str, str] | None = None,
    schema: T.StructType | None = None,
    store: str | None = None,
    infer: bool = True,
) -> DataFrame:
    """One row per document of the collection named by the merged options.

    With ``schema`` the fields are conformed to it by name (missing fields
    become nulls); without it the inferred schema is kept and reported.  With
    ``infer=False`` a file store parses straight into ``schema``.
    """
    merged = read_options(spark, options)
    store = store or spark.conf.get(FORMAT_KEY, "mongodb")
    if store == "mongodb":
        df = spark.read.format("mongodb").options(**merged).load()
    elif store == "json":
        reader = spark.read.option("timestampFormat", MICROS_TIMESTAMP)
        if schema is not None and not infer:
            # Fields are parsed straight into the table types; no inference pass.
            return reader.schema(schema).json(_collection_path(merged))
        df = reader.json(_collection_path(merged))
    else:
        raise ValueError(f"unknown document store {store!r}")
    log.info("collection %s: %s", merged.get("collection"), df.schema.simpleString())
    return conform(df, schema) if schema is not None else df


def write_collection(df: DataFrame, options: Mapping[str, str], store: str = "json") -> None:
    """Store ``df`` as a collection, one document per row (null fields left out)."""
    if store == "mongodb":
        df.write.format("mongodb").options(**options).mode("append").save()
    elif store == "json":
        df.write.mode("errorifexists").option("timestampFormat", MICROS_TIMESTAMP).json(_collection_path(options))
    else:
        raise ValueError(f"unknown document store {store!r}")


def _conform_column(col: Column, source: T.DataType, target: T.DataType) -> Column:
    if isinstance(target, T.StructType):
        if not isinstance(source, T.StructType):
            return F.lit(None).cast(target)
        names = {f.name: f.dataType for f in source.fields}
        fields = [
            (_conform_column(col.getField(f.name), names[f.name], f.dataType) if f.name in names
             else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in target.fields
        ]
        return F.when(col.isNull(), F.lit(None).cast(target)).otherwise(F.struct(*fields))
    if isinstance(target, T.ArrayType):
        if not isinstance(source, T.ArrayType):
            return F.lit(None).cast(target)
        return F.transform(col, lambda x: _conform_column(x, source.elementType, target.elementType))
    return col.cast(target)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s fields by name, in its order and types, at every nesting level."""
    present = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[
        (_conform_column(F.col(f"`{f.name}`"), present[f.name], f.dataType) if f.name in present
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])

"""Line de-duplication that can take in and give back documents.

A line's key is the line without ASCII white space at its ends, its ASCII letters lower-cased.  A key of
at least ``least_chars`` characters that several documents hold keeps its lines in the document with the
smallest id and loses them in all others.

``LineIndex`` remembers what it has seen in one folder:

* ``references``: the exact record of which document holds which key, one row for each change.
  Counting its rows gives a key's reference count.
* ``filters``: for each shard of the keys, a cuckoo filter with every key held.

Arriving documents are checked against the filters first.  Keys that these do not know are new, so
only the others are looked up in the references.  Deleting documents takes their references back,
removes keys that nobody holds any more from the filters, and gives lines to the next document.

Each change writes a new version beside the earlier ones and never touches those, so an index can
be read while it changes and a failed change leaves no trace.  One writer at a time.

Documents without an id are returned whole and never count as holders; a null text is one empty
line.  Rows that share an id count as one document.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.columns import beside_others
from panelcraft.llm.cuckoo import CuckooFilter

KEYS_PER_SHARD = 250_000
FILTERS = "shard int, filter binary, held long"


def line_keys(text: str | None, least_chars: int) -> list[bytes | None]:
    """For each line, the 128-bit hash of its key, or None if the key is too short."""
    keys: list[bytes | None] = []
    for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n"):
        key = line.strip().lower()
        # Fewer bytes than characters asked for is too short in any case.
        long_enough = len(key) >= least_chars and (len(key) >= 4 * least_chars or len(key.decode("utf-8", "surrogatepass")) >= least_chars)
        keys.append(xxhash.xxh3_128_digest(key) if long_enough else None)
    return keys


def _distinct_keys(least_chars: int) -> Column:
    def keys(texts: pd.Series) -> pd.Series:
        return pd.Series([list({key for key in line_keys(text, least_chars) if key}) for text in texts])

    return F.pandas_udf(keys, "array<binary>")("text")


def _without(least_chars: int) -> Column:
    """Each text without the lines whose keys are in column ``_lost``."""

    def strip(texts: pd.Series, lost: pd.Series) -> pd.DataFrame:
        rows = []
        for text, keys in zip(texts, lost, strict=True):
            lines = (text or "").split("\n")
            gone = set() if keys is None else set(keys)
            kept = lines if not gone else [line for line, key in zip(lines, line_keys(text, least_chars), strict=True) if key not in gone]
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    return F.pandas_udf(strip, "text string, n_lines long, n_dropped long")("text", "_lost")


class LineIndex:
    """The lines of a growing and shrinking set of documents, kept in ``folder``.

    ``folder`` is shared by all executors and belongs to this index alone.
    """

    def __init__(self, spark: SparkSession, folder: str, least_chars: int = 10):
        self.spark, self.folder, self.least_chars = spark, folder.rstrip("/"), least_chars
        latest = self._read("filters")
        self.version = 0 if latest is None else latest.agg(F.max("version")).first()[0] or 0

    def _read(self, table: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.folder}/{table}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def references(self, keys: DataFrame | None = None) -> DataFrame:
        """Which document holds which key now: (key, doc_id); of ``keys`` only, if given."""
        changes = self._read("references")
        if changes is None:
            return self.spark.createDataFrame([], "key binary, doc_id long")
        changes = changes.where(F.col("version") <= self.version)
        if keys is not None:
            changes = changes.join(keys, "key", "left_semi")
        held = changes.groupBy("key", "doc_id").agg(F.max_by("held", "version").alias("held"))
        return held.where("held").select("key", "doc_id")

    def _filters(self) -> DataFrame:
        return self._read("filters").where(F.col("version") == self.version).select("shard", "filter", "held")

    def _record(self, docs: DataFrame, held: bool) -> DataFrame:
        """Writes the references of ``docs`` as the next version's and reads them back."""
        changes = docs.where("doc_id is not null").select("doc_id", F.explode(_distinct_keys(self.least_chars)).alias("key"))
        path = f"{self.folder}/references/version={self.version + 1}"
        changes.select("key", "doc_id", F.lit(held).alias("held")).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _write_filters(self, filters: DataFrame) -> None:
        filters.write.mode("overwrite").parquet(f"{self.folder}/filters/version={self.version + 1}")
        self.version += 1

    def _with_filters(self, keys: DataFrame, change: Callable, schema: str) -> DataFrame:
        """``change`` applied to each shard's filter and the distinct ``keys`` that belong to it."""
        stored = self._filters()
        return stored.groupBy("shard").cogroup(_sharded(keys, stored.count()).groupBy("shard")).applyInPandas(change, schema)

    def _take_in(self, new: DataFrame) -> None:
        """Adds distinct keys that no document held before; all filters are built anew if they get full."""
        count = new.count()
        held = (self._filters().agg(F.sum("held")).first()[0] or 0) if self.version else 0
        if self.version and held + count <= KEYS_PER_SHARD * self._filters().count():
            filters = self._with_filters(new, _add, FILTERS)
        else:
            keys = new.union(self.references().select("key").distinct()).distinct() if self.version else new
            shards = -(-2 * (held + count) // KEYS_PER_SHARD) or 1
            every = self.spark.range(shards).select(F.col("id").cast("int").alias("shard"))
            filters = every.groupBy("shard").cogroup(_sharded(keys, shards).groupBy("shard")).applyInPandas(_build, FILTERS)
        self._write_filters(filters)

    def insert(self, docs: DataFrame) -> DataFrame:
        """Takes in ``docs`` and returns them without the lines that documents with smaller ids hold.

        ``text`` is what stays; columns n_lines and n_dropped are added or replaced.
        """
        changes = self._record(docs, True)
        held = changes.select("key", "doc_id")
        new = held.select("key").distinct()
        if self.version:
            # Keys that the filters do not know need no look-up in the references.
            earlier = self.references(self._with_filters(new, _known, "key binary")).checkpoint()
            new = new.join(earlier.select("key").distinct(), "key", "left_anti")
            held = held.union(earlier)
        self._take_in(new)
        return self._strip(docs, changes, _owners(held))

    def delete(self, docs: DataFrame) -> None:
        """Takes back ``docs``, given with the texts they were inserted with.  An empty index stays empty."""
        if not self.version:
            return
        gone = self._record(docs, False).select("key", "doc_id").distinct()
        before = self.references(gone.select("key").distinct())
        after = before.join(gone, ["key", "doc_id"], "left_anti").select("key").distinct()
        free = before.select("key").distinct().join(after, "key", "left_anti")
        self._write_filters(self._with_filters(free, _remove, FILTERS))

    def apply(self, docs: DataFrame) -> DataFrame:
        """``docs``, all of them in the index, as ``insert`` would return them now."""
        keys = docs.where("doc_id is not null").select("doc_id", F.explode(_distinct_keys(self.least_chars)).alias("key"))
        return self._strip(docs, keys, _owners(self.references()))

    def _strip(self, docs: DataFrame, keys: DataFrame, owners: DataFrame) -> DataFrame:
        # Written first, so that Spark may split the join for a line that very many documents hold.
        lost = keys.join(owners.checkpoint(), "key").where("doc_id > owner").groupBy("doc_id").agg(F.collect_set("key").alias("_lost"))

        def stripped(rows: DataFrame) -> DataFrame:
            found = rows.join(lost, "doc_id", "left").withColumn("_stripped", _without(self.least_chars))
            return found.withColumns({name: F.col(f"_stripped.{name}") for name in ("text", "n_lines", "n_dropped")})

        return beside_others(docs, ("doc_id", "text"), stripped, ("n_lines", "n_dropped"))


def _owners(held: DataFrame) -> DataFrame:
    """The smallest document of each key that several documents hold: (key, owner)."""
    ends = held.groupBy("key").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
    return ends.where("owner < last").select("key", "owner")


def _sharded(keys: DataFrame, shards: int) -> DataFrame:
    return keys.select(F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard"), "key")


def _hashes(keys: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(keys["key"]), np.uint64)[::2]


def _row(stored: pd.DataFrame, one: CuckooFilter) -> pd.DataFrame:
    return pd.DataFrame({"shard": stored["shard"].iloc[:1], "filter": [one.to_bytes()], "held": [one.count()]})


def _build(shard: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
    size = max(len(keys), KEYS_PER_SHARD)
    while not (one := CuckooFilter.for_keys(size)).add(_hashes(keys)):
        size *= 2
    return _row(shard, one)


def _known(stored: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
    return keys.loc[CuckooFilter.from_bytes(stored["filter"].iloc[0]).contains(_hashes(keys)), ["key"]]


def _add(stored: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
    one = CuckooFilter.from_bytes(stored["filter"].iloc[0])
    if not one.add(_hashes(keys)):
        raise RuntimeError(f"shard {stored['shard'].iloc[0]} has no room for {len(keys)} keys beside {one.count()}")
    return _row(stored, one)


def _remove(stored: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
    one = CuckooFilter.from_bytes(stored["filter"].iloc[0])
    one.remove(_hashes(keys))
    return _row(stored, one)

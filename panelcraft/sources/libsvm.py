"""LIBSVM text lines: parsing into labelled sparse rows, and the quarantine of
lines that cannot be parsed.

A line is trimmed and split on spaces or tabs.  A valid line is a numeric
label followed by ``index:value`` pairs with integer indices of 1 or more,
strictly increasing, and numeric values.  An index beyond the range of an
integer is a bad pair.  Parsing and validation are plain
column expressions (regular expressions and higher-order array functions),
so they run inside Spark's generated code with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
INTEGER = r"[+-]?[0-9]+"

# Quarantine reasons, in the order they are tested.
REASONS = ("empty", "comment", "bad_label", "bad_pair", "bad_index", "unordered")


def _analysed(lines: DataFrame, line_col: str) -> DataFrame:
    trimmed = F.regexp_replace(F.col(line_col), r"^\s+|\s+$", "")
    staged = lines.withColumn("__line", trimmed)
    line = F.col("__line")
    # Every check but the order of indices is a regular expression over the
    # whole line, compiled once and run in generated code.
    first_token = F.regexp_extract(line, r"^[^ \t]+", 0)
    # Possessive: a line of any length is matched without recursion.
    well_formed = line.rlike(rf"^[^ \t]+([ \t]+{INTEGER}:{NUMBER})*+$")
    index_below_one = line.rlike(r"[ \t](-[0-9]+|[+]?0+):")
    tokens = F.split(line, r"[ \t]+")
    pairs = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    staged = staged.withColumn("__tokens", F.when(line != F.lit(""), tokens))
    staged = staged.withColumn(
        "__indices", F.transform(pairs, lambda t: F.substring_index(t, ":", 1).try_cast("int")))
    staged = staged.withColumn(
        "__values", F.transform(pairs, lambda t: F.substring_index(t, ":", -1).try_cast("double")))
    m = F.size("__indices")
    # Consecutive indices compared pairwise: each line's array is walked once.
    steps = F.zip_with(F.slice("__indices", 1, F.greatest(m - 1, F.lit(0))),
                       F.slice("__indices", 2, F.greatest(m - 1, F.lit(0))),
                       lambda a, b: b > a)
    reason = (F.when(line == F.lit(""), F.lit("empty"))
              .when(line.startswith("#"), F.lit("comment"))
              .when(~first_token.rlike(f"^{NUMBER}$"), F.lit("bad_label"))
              .when(~well_formed | F.exists("__indices", lambda i: i.isNull()), F.lit("bad_pair"))
              .when(index_below_one, F.lit("bad_index"))
              .when(~F.forall(steps, lambda ok: ok), F.lit("unordered")))
    return staged.withColumn("__reason", reason)


def invalid_lines(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """One row per line that cannot be parsed: its id and the first failing reason."""
    analysed = _analysed(lines, line_col)
    return analysed.where(F.col("__reason").isNotNull()).select(id_col, F.col("__reason").alias("reason"))


def parse_lines(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """One row per valid line: id, label, 1-based indices and values as written."""
    analysed = _analysed(lines, line_col)
    return analysed.where(F.col("__reason").isNull()).select(
        id_col,
        F.col("__tokens")[0].cast("double").alias("label"),
        F.col("__indices").alias("indices"),
        F.col("__values").alias("values"),
    )


def feature_width(parsed: DataFrame) -> int:
    """The largest index of any parsed row (0 when there is none)."""
    row = parsed.agg(F.max(F.array_max("indices")).alias("w")).first()
    return int(row["w"] or 0)


def sparse_vectors(parsed: DataFrame, width: int, path: str, *kept: str) -> DataFrame:
    """Parsed rows as MLlib reads them: label and a sparse ``features`` vector of ``width``.

    The rows are written as LIBSVM files to ``path``, a new folder that all executors share.  Columns
    ``kept``, with few values each, become folders there and stay in the result.
    """
    pairs = F.zip_with("indices", "values", lambda index, value: F.concat_ws(":", index, value))
    lines = parsed.select(*kept, F.concat_ws(" ", F.col("label").cast("string"), pairs).alias("value"))
    lines.write.partitionBy(*kept).text(path)
    return parsed.sparkSession.read.format("libsvm").option("numFeatures", str(max(width, 1))).load(path)

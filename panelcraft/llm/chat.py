r"""Chat conversations as training text that can be read back exactly.

Each turn becomes ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line break.  A text may
itself hold such control strings; the parser accepts no ``<|`` inside a text.  So each turn is written, parsed again and compared with its source;
if the parser recovers anything else, every ``<|`` in the text gets a backslash after its ``<`` (and
``<\|`` one more), which the parser takes away again.  Texts without control strings stay as they are.
The whole conversation is parsed again at the end, and the job fails if a turn differs.

Roles are written in URL encoding, which leaves ordinary names unchanged.  A null role or text is an
empty one.  Turns are in the order of ``turn`` (null first), then of role and text.  A conversation is
one string, so all its turns meet in one row; nothing else does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"), text, F.lit(END))


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def parse(formatted: str | Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text), null where one is malformed."""

    def turn(part: Column) -> Column:
        head = F.instr(part, "\n")
        role = F.try_url_decode(F.substr(part, F.lit(len(START) + 1), head - len(START) - 1))
        text = F.substr(part, head + 1)
        well_formed = F.startswith(part, F.lit(START)) & (head > 0) & ~F.contains(text, F.lit("<|"))
        return F.when(well_formed, F.struct(role.alias("role"), _unescape(text).alias("text")))

    # After the last end mark nothing follows; what does is a malformed turn.
    parts = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text): (conv_id, formatted, loss_mask).

    ``loss_mask`` has a flag for each turn: true puts its text, without the lines and marks
    around it, under the training loss.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    plain = _render(F.col("role"), F.col("text"))
    same = F.to_json(parse(plain)) == F.to_json(F.array(F.struct("role", "text")))
    written = F.when(F.coalesce(same, F.lit(False)), plain).otherwise(_render(F.col("role"), _escape(F.col("text"))))
    rows = rows.withColumn("written", written)
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "written"))).alias("turns"))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    whole = whole.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t["written"]), "").alias("formatted"),
        F.transform("turns", lambda t: t["role"] == LEARNED_ROLE).alias("loss_mask"),
        source.alias("source"),
    )
    differs = F.raise_error(F.concat(F.lit("conversation cannot be read back: "), F.coalesce(F.col("conv_id").cast("string"), F.lit("null"))))
    checked = F.when(parse("formatted") == F.col("source"), F.col("formatted")).otherwise(differs)
    return whole.select("conv_id", checked.alias("formatted"), "loss_mask")


def digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations.

    Columns: conv_id, n_turns, turns_sha256 (of role, line break, text and line break of each turn),
    loss_chars and loss_sha256 (of all text under the loss mask, one after the other), formatted_chars.
    """
    read = formatted.select("conv_id", parse("formatted").alias("turns"), "loss_mask", F.length("formatted").alias("formatted_chars"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.zip_with("turns", "loss_mask", lambda t, learn: F.when(learn, t["text"]).otherwise("")), "")
    read = read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), lines.alias("lines"), learned.alias("learned"), "formatted_chars")
    return read.select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )

"""Conversations as training text, with a template that can be parsed back without loss.

A prompt turn is written `[INST]role, new line, text[/INST]` and a turn to be learnt
`<s>role, new line, text</s>`. Every turn is rendered as it is and parsed again; where the parser does not
give back the same role and text, because the text holds control strings, they are escaped by a backslash
after their first sign, and the turn is parsed once more. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEARNT_ROLES = ("assistant",)
CONTROL = r"([<\[])(\\*/?(?:s>|INST\]))"
ESCAPED = r"([<\[])\\(\\*/?(?:s>|INST\]))"
TURN_END = r"\[/INST\]|</s>"


def escape(text: Column) -> Column:
    """Adds one backslash to every control string, escaped or not, so that `unescape` restores any text."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2")


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (learnt boolean, role, text)."""
    def turn(piece: Column) -> Column:
        learnt = piece.startswith(F.lit("<s>"))
        body = F.substr(piece, F.when(learnt, F.lit(4)).otherwise(F.lit(7)))
        name = F.substring_index(body, "\n", 1)
        return F.struct(learnt.alias("learnt"), F.url_decode(name).alias("role"),
                        unescape(F.substr(body, F.char_length(name) + 2)).alias("text"))

    pieces = F.split(formatted, TURN_END)
    return F.transform(F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)  # nothing follows the last end


def render(role: Column, text: Column) -> Column:
    """One turn in the template. The role is URL-encoded, so it cannot hold a new line or control string."""
    name = F.concat(F.url_encode(role), F.lit("\n"))
    return (F.when(role.isin(*LEARNT_ROLES), F.concat(F.lit("<s>"), name, text, F.lit("</s>")))
            .otherwise(F.concat(F.lit("[INST]"), name, text, F.lit("[/INST]"))))


def format_conversations(turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """(key, n_turns, formatted, loss_spans) per conversation.

    Turns come in `order`, equal ones by role and text; missing roles and texts count as empty, a missing
    key is a conversation of its own, and repeated rows are repeated turns. `loss_spans` holds (start,
    length), in characters from 0, of the texts to be learnt, as they stand in `formatted`.
    """
    rows = turns.select(F.col(key).alias("key"), F.col(order).alias("place"), F.coalesce(role, F.lit("")).alias("role"),
                        F.coalesce(text, F.lit("")).alias("text"))
    plain, escaped = render(F.col("role"), F.col("text")), render(F.col("role"), escape(F.col("text")))
    back = parse_turns(F.col("plain"))
    same = (F.size(back) == 1) & back[0]["role"].eqNullSafe(F.col("role")) & back[0]["text"].eqNullSafe(F.col("text"))
    rendered = (rows.withColumn("plain", plain).withColumn("line", F.when(same, F.col("plain")).otherwise(escaped))
                .select("key", "place", "role", "text", "line"))
    turn = Window.partitionBy("key").orderBy("place", "role", "text")
    ended = F.sum(F.char_length("line").cast("long")).over(turn.rowsBetween(Window.unboundedPreceding, 0))
    head = F.when(F.col("role").isin(*LEARNT_ROLES), F.char_length(F.url_encode("role")) + 4)
    spans = (rendered.withColumn("n", F.row_number().over(turn)).withColumn("ended", ended)
             .withColumn("start", F.col("ended") - F.char_length("line") + head)
             .withColumn("span", F.when(head.isNotNull(), F.struct("start", (F.col("ended") - 4 - F.col("start")).alias("length")))))
    lines = F.array_sort(F.collect_list(F.struct("n", "line", "span")))
    return (spans.groupBy("key").agg(lines.alias("lines"))
            .select(F.col("key").alias(key), F.size("lines").cast("long").alias("n_turns"),
                    F.array_join("lines.line", "").alias("formatted"),
                    F.filter("lines.span", lambda s: s.isNotNull()).alias("loss_spans")))


def digests_of_formatted(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """(key, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars), all read back from `formatted`."""
    turns = formatted.select(key, "formatted", parse_turns(F.col("formatted")).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform(F.filter("turns", lambda t: t["learnt"]), lambda t: t["text"]), "")
    return (turns.withColumn("said", said).withColumn("learnt", learnt)
            .select(key, F.size("turns").cast("long").alias("n_turns"), F.sha2(F.col("said").cast("binary"), 256).alias("turns_sha256"),
                    F.char_length("learnt").cast("long").alias("loss_chars"), F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))

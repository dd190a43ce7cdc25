"""Chat formatting: conversations become one training text each, with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that the template uses, and what stands for them in roles and texts. The escape
#: character comes first; reading back goes the other way round.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))
TURN_END = "</turn>"
#: Stands between the texts of merged turns, so that their words don't run together.
JOINT = "<+>"


def escaped(text: Column) -> Column:
    for char, code in ESCAPES:
        text = F.replace(text, F.lit(char), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for char, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(char))
    return text


def format_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """``id, formatted, loss_spans``, one row per conversation.

    ``formatted`` is ``<turn role>text</turn>`` for each turn, in order. Adjacent turns of one
    role are merged into one, their texts parted by ``<+>``. Template characters inside roles and
    texts are escaped, so that no text can forge a marker, and :func:`read_chats` restores them.
    ``loss_spans`` lists the ``start`` (from 0) and ``length``, in characters, of each text of the
    trained role; markers are never under the mask.

    Null texts and roles count as empty. Rows with equal turn numbers, null ones first, follow by
    role and text; repeated rows stay. Rows without a conversation id form one conversation.
    """
    rows = turns.select(
        F.col(id_col).alias("id"),
        F.struct(
            F.col(turn_col).alias("turn"),
            F.coalesce(role_col, F.lit("")).alias("role"),
            escaped(F.coalesce(F.col(text_col), F.lit(""))).alias("text"),
        ).alias("row"),
    )
    chats = rows.groupBy("id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    # The places where the role changes cut the sorted rows into turns.
    starts = F.filter(
        F.sequence(F.lit(1), F.size("rows")),
        lambda i: (i == 1) | (F.element_at("rows", i)["role"] != F.element_at("rows", F.greatest(i - 1, F.lit(1)))["role"]),
    )
    ends = F.concat(F.slice("starts", 2, F.greatest(F.size("starts") - 1, F.lit(0))), F.array(F.size("rows") + 1))
    merged = F.zip_with(
        "starts", ends,
        lambda a, b: F.struct(
            F.element_at("rows", a)["role"].alias("role"),
            F.transform(F.slice("rows", a, b - a), lambda r: r["text"]).alias("texts"),
        ),
    )
    chats = chats.withColumn("starts", starts).withColumn("turns", merged)

    # Each text becomes a piece: what stands before it, the text, and what follows it.
    pieces = F.flatten(
        F.transform(
            "turns",
            lambda t: F.transform(
                t["texts"],
                lambda text, i: F.struct(
                    F.when(i == 0, F.concat(F.lit("<turn "), escaped(t["role"]), F.lit(">"))).otherwise(F.lit(JOINT)).alias("before"),
                    text.alias("text"),
                    F.when(i == F.size(t["texts"]) - 1, F.lit(TURN_END)).otherwise(F.lit("")).alias("after"),
                    (t["role"] == trained_role).alias("trained"),
                ),
            ),
        )
    )
    length = lambda p: F.length(p["before"]) + F.length(p["text"]) + F.length(p["after"])
    begins = F.aggregate(
        "pieces", F.array(F.lit(0)), lambda acc, p: F.concat(acc, F.array(F.element_at(acc, -1) + length(p)))
    )
    spans = F.transform(
        F.filter(
            F.zip_with("pieces", F.slice("begins", 1, F.size("pieces")), lambda p, at: F.struct(p.alias("p"), at.alias("at"))),
            lambda x: x["p"]["trained"],
        ),
        lambda x: F.struct(
            (x["at"] + F.length(x["p"]["before"])).alias("start"), F.length(x["p"]["text"]).alias("length")
        ),
    )
    return (
        chats.withColumn("pieces", pieces)
        .withColumn("begins", begins)
        .select(
            F.col("id").alias(id_col),
            F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"], p["after"])), "").alias("formatted"),
            spans.alias("loss_spans"),
        )
    )


def read_chats(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``id, turns, loss_text`` read back from the columns of :func:`format_chats`.

    ``turns`` is an array of ``role, text`` with all characters restored, the texts of a merged
    turn joined without anything between. ``loss_text`` is what stands under the loss mask.
    """
    blocks = F.filter(F.split("formatted", F.lit(TURN_END)), lambda b: b != "")
    turns = F.transform(
        blocks,
        lambda b: F.struct(
            unescaped(F.substring_index(F.replace(b, F.lit("<turn "), F.lit("")), ">", 1)).alias("role"),
            unescaped(F.replace(F.substring(b, F.instr(b, ">") + 1, F.length(b)), F.lit(JOINT), F.lit(""))).alias("text"),
        ),
    )
    loss = F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    return formatted.select(id_col, turns.alias("turns"), F.array_join(loss, "").alias("loss_text"))

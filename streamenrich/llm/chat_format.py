"""Format conversations as training texts, from typed content parts.

A turn is a list of parts: text, image, audio or document. Visiting them in order flattens a turn into
one string, in which each attachment leaves a placeholder; a list beside it records what the
placeholders refer to and how many tokens they expand to.

The markers of the template start with ``<`` and end with ``>``. Texts are escaped so that neither
character occurs in them, and unescaping restores them exactly, whatever they say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.llm.text import total, whole

PARTS = "array<struct<kind:string,text:string,ref:string,tokens:bigint>>"

#: Tokens that an attachment expands to if its part does not say.
EXPANDED_TOKENS = {"image": 576, "audio": 750, "document": 1024}

END = "</turn>\n"


def escape(text: Column) -> Column:
    for char, code in (("\\", "\\b"), ("<", "\\l"), (">", "\\g")):
        text = F.replace(text, F.lit(char), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for code, char in (("\\g", ">"), ("\\l", "<"), ("\\b", "\\")):
        text = F.replace(text, F.lit(code), F.lit(char))
    return text


def flatten(part: Column) -> Column:
    """What a part leaves in the turn: its escaped text, or a placeholder of its kind."""
    kind = F.coalesce(part["kind"], F.lit("text"))
    return F.when(kind == "text", escape(whole(part["text"]))).otherwise(
        F.concat(F.lit("<"), escape(kind), F.lit(">")))


def attachment(part: Column) -> Column:
    tokens = part["tokens"]
    for kind, usual in EXPANDED_TOKENS.items():
        tokens = F.coalesce(tokens, F.when(part["kind"] == kind, usual))
    return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"),
                    F.coalesce(tokens, F.lit(0)).alias("tokens"))


def format_chats(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation, from rows of ``conv_id, turn, role, parts``.

    ``formatted`` holds the turns by number; equal or missing numbers follow in the order of role and
    text, nulls first, and repeated rows are repeated turns. ``attachments`` lists what the
    placeholders stand for, in their order. ``loss_spans`` marks the text to learn from, that of the
    role ``learn_from``: index of the turn, first character in it, and length. A null role or part
    counts as empty.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(PARTS))
    flat = turns.select(
        "conv_id", "turn", whole("role").alias("role"),
        F.array_join(F.transform(parts, flatten), "").alias("body"),
        F.transform(F.filter(parts, lambda p: p["kind"] != "text"), attachment).alias("attachments"))
    turn = F.struct("turn", "role", "body", "attachments")
    chats = flat.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def head(t: Column) -> Column:
        return F.concat(F.lit("<turn "), escape(t["role"]), F.lit(">"))

    spans = F.filter(F.transform("turns", lambda t, i: F.struct(
        i.alias("turn"), F.length(head(t)).alias("start"), F.length(t["body"]).alias("length"),
        (t["role"] == learn_from).alias("learn"))), lambda s: s["learn"])
    listed = F.flatten(F.transform("turns", lambda t: t["attachments"]))
    return chats.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(head(t), t["body"], F.lit(END))), "")
        .alias("formatted"),
        listed.alias("attachments"),
        total(F.transform(listed, lambda a: a["tokens"])).alias("attachment_tokens"),
        F.transform(spans, lambda s: s.dropFields("learn")).alias("loss_spans"))


def read_chats(chats: DataFrame) -> DataFrame:
    """Read ``formatted`` and ``loss_spans`` back: the turns' roles and texts, and the texts to learn
    from, in order."""
    pieces = chats.select("*", F.split("formatted", f"(?<={END})").alias("_pieces"))
    pieces = pieces.withColumn("_pieces", F.filter("_pieces", lambda p: p != ""))
    body = r"(?s)^<turn ([^>]*)>(.*)</turn>\n$"
    return pieces.select(
        *chats.columns,
        F.transform("_pieces", lambda p: F.struct(
            unescape(F.regexp_extract(p, body, 1)).alias("role"),
            unescape(F.regexp_extract(p, body, 2)).alias("text"))).alias("turns"),
        F.transform("loss_spans", lambda s: unescape(F.substring(
            F.get("_pieces", s["turn"]), s["start"] + 1, s["length"]))).alias("learned"))


def text_parts(text: str = "text") -> Column:
    """A plain text as the only part of a turn."""
    none = F.lit(None)
    part = F.struct(F.lit("text").alias("kind"), whole(text).alias("text"), none.alias("ref"), none.alias("tokens"))
    return F.array(part).cast(PARTS)


def read_conversations(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/conversations.parquet")


def check_format(conversations: DataFrame) -> DataFrame:
    """Format conversations and digest what is read back from the result, to compare with the input."""
    turns = conversations.select("conv_id", "turn", "role", text_parts().alias("parts"))
    chats = read_chats(format_chats(turns))
    told = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))

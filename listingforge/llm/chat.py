"""Chat formatting: turns with typed content parts as one training text.

Every turn becomes ``<|im_start|>role<|im_sep|>body<|im_end|>`` and a line feed.
Each content part is rendered by the rule for its kind: text is escaped; an image, an
audio clip or a document becomes a placeholder, and its reference and the number
of tokens that will take the placeholder's place are recorded in the same order.

Control strings inside roles and texts are escaped with a word joiner after
their first character, so no text can open, close or imitate a turn. Other text
stays as it is, and :func:`unescape` restores every escaped one exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURN_START, ROLE_END, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
#: Control strings of common tokenizers and chat templates.
FOREIGN = ("<s>", "</s>", "<unk>", "<pad>", "<|endoftext|>", "<|startoftext|>", "[INST]", "[/INST]")
#: Tokens for each unit of an attachment's amount: a pixel of an image, a second
#: of audio, a page of a document.
TOKEN_RATES = {"image": 1 / 784, "audio": 25.0, "document": 1024.0}
#: Type of a ``parts`` column.
PARTS = "array<struct<kind:string,text:string,reference:string,amount:double>>"

_GUARD = "\u2060"
_TAILS = "|".join(sorted({re.escape(mark[1:]) for mark in
                          (TURN_START, ROLE_END, TURN_END, *PLACEHOLDERS.values(), *FOREIGN)}))


def escape(text: Column) -> Column:
    """Put one more word joiner behind the first character of control strings."""
    return F.regexp_replace(text, rf"([<\[]{_GUARD}*)(?={_TAILS})", rf"$1{_GUARD}")


def unescape(text: Column) -> Column:
    """The exact text that :func:`escape` was given."""
    return F.regexp_replace(text, rf"([<\[]{_GUARD}*){_GUARD}(?={_TAILS})", "$1")


def text_part(text: str) -> Column:
    """A ``parts`` value that holds one text column."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.col(text).alias("text"),
                            F.lit(None).cast("string").alias("reference"),
                            F.lit(None).cast("double").alias("amount")))


def _body(parts: Column) -> Column:
    """All parts of a turn, one after another. Texts that stand side by side are escaped
    as one, since a control string may begin in one part and end in the next."""
    def mark(part: Column) -> Column:
        return F.coalesce(*[F.when(part["kind"] == kind, shown) for kind, shown in PLACEHOLDERS.items()])

    def add(state: Column, part: Column) -> Column:
        text = F.concat(state["text"], F.coalesce(part["text"], F.lit("")))
        return F.when(mark(part).isNull(), F.struct(state["done"].alias("done"), text.alias("text"))).otherwise(
            F.struct(F.concat(state["done"], escape(state["text"]), mark(part)).alias("done"), F.lit("").alias("text")))

    return F.aggregate(parts, F.struct(F.lit("").alias("done"), F.lit("").alias("text")), add,
                       lambda state: F.concat(state["done"], escape(state["text"])))


def _attachment(part: Column) -> Column:
    rate = F.lit(0.0)
    for kind, each in TOKEN_RATES.items():
        rate = F.when(part["kind"] == kind, each).otherwise(rate)
    tokens = F.greatest(F.lit(1), F.ceil(F.coalesce(part["amount"], F.lit(0.0)) * rate))
    return F.struct(part["kind"].alias("kind"), part["reference"].alias("reference"),
                    tokens.cast("long").alias("tokens"))


def format_chats(turns: DataFrame, *, learned_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Format each conversation of a table (``conv_id``, ``turn``, ``role``, ``text``
    or ``parts``; see :data:`PARTS`).

    Returns one row per conversation: ``conv_id``, ``n_turns``, ``formatted``,
    ``loss_spans`` (start from 0 and length, in code points, of the bodies that a
    model learns to write), ``attachments`` (kind, reference and token count for
    each placeholder, in order) and ``attachment_tokens``.

    Turns go by number, null first; ties by role and text. Repeated rows are turns
    of their own. A null text, role or list of parts counts as empty, a part of
    unknown kind as text, and a null conversation id names one conversation. An
    attachment of unknown size counts one token. Other columns are ignored, and an
    empty table gives an empty result. A conversation is one value, so it has to
    fit into one row.
    """
    parts = F.col("parts") if "parts" in turns.columns else text_part("text")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce(parts, F.array().cast(PARTS)).alias("parts"))
    rows = rows.select(
        "conv_id", "turn", "role",
        F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(ROLE_END)).alias("head"),
        _body(F.col("parts")).alias("body"),
        F.transform(F.filter("parts", lambda p: p["kind"].isin(*PLACEHOLDERS)),
                    _attachment).alias("attachments"))
    whole = F.concat("head", "body", F.lit(TURN_END + "\n"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    placed = rows.select(
        "conv_id", "attachments", whole.alias("shown"),
        F.row_number().over(in_order).alias("place"),
        F.when(F.col("role").isin(*learned_roles), F.struct(
            (F.sum(F.length(whole)).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
             - F.length(whole) + F.length("head")).alias("start"),
            F.length("body").cast("long").alias("length"))).alias("span"))
    chats = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("place", "shown", "span", "attachments"))).alias("turns"))
    attachments = F.flatten("turns.attachments")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.shown", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"])
        .alias("attachment_tokens"))


def read_turns(formatted: str = "formatted") -> Column:
    """The roles and texts of a formatted chat, as an array of ``role``, ``text``;
    placeholders stay in the texts."""
    turns = F.split(F.col(formatted), rf"\Q{TURN_END}\E\n")
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len(TURN_START) + 1)), ROLE_END, 1)).alias("role"),
        unescape(F.substring_index(t, ROLE_END, -1)).alias("text")))


def learned_text(formatted: str = "formatted", spans: str = "loss_spans") -> Column:
    """All text under the loss mask of a formatted chat, unescaped and joined."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(F.col(formatted), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and fingerprint what can be read back from the
    result: all turns, and the text that a model learns to write."""
    chats = format_chats(turns).withColumn("learned", learned_text())
    listed = F.array_join(F.transform(
        read_turns(), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", "n_turns", F.sha2(listed, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "attachment_tokens")

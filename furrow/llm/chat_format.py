r"""Chat transcripts as training text, with a mask of what the model is to learn.

Adjacent turns of one role become one turn of the transcript, so that roles alternate:

    <turn>user<turn:says>Hello<turn:then>Are you there?</turn><turn>assistant<turn:says>Yes.</turn>

Roles and texts may hold anything: a ``<`` before ``turn`` or ``/turn`` gets a backslash after it, and one
more if it has some already, so no text can open or close a turn, and every text can be read back exactly.

A conversation is written in examples of at most ``TURNS`` turns, so that one of any length fits; a turn that
goes on in the next example is opened anew there.  Null roles and texts are empty; turns are ordered by
number, null first, then by role and text; repeated turns are turns of their own.  Turns without a
conversation id are left out, and an empty table gives no example.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.turns import numbered, sequence_hashes

OPEN, SAYS, THEN, CLOSE = "<turn>", "<turn:says>", "<turn:then>", "</turn>"
# Turns of one example at most.
TURNS = 512
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def merge_turns(turns: Column) -> Column:
    """Ordered turns (role, text) as an array of (role, texts), one per run of turns of one role."""
    none = F.array().cast("array<struct<role:string,texts:array<string>>>")

    def add(merged: Column, turn: Column) -> Column:
        last, before = F.element_at(merged, -1), F.slice(merged, 1, F.size(merged) - 1)
        texts = F.array(turn["text"])
        return F.when((F.size(merged) > 0) & (F.try_element_at(merged, F.lit(-1))["role"] == turn["role"]), F.concat(
            before, F.array(F.struct(turn["role"].alias("role"), F.concat(last["texts"], texts).alias("texts"))))).otherwise(
            F.concat(merged, F.array(F.struct(turn["role"].alias("role"), texts.alias("texts")))))

    return F.aggregate(turns, none, add)


def pieces(merged: Column) -> Column:
    """The transcript in order, as pieces of text that are learned or not."""

    def piece(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    def turn(own: Column) -> Column:
        head = F.concat(F.lit(OPEN), escape(own["role"]), F.lit(SAYS))
        texts = F.transform(own["texts"], lambda text, i: F.array(
            piece(F.when(i == 0, head).otherwise(F.lit(THEN)), F.lit(False)),
            piece(escape(text), own["role"] == LEARNED_ROLE)))
        return F.concat(F.flatten(texts), F.array(piece(F.lit(CLOSE), F.lit(False))))

    return F.flatten(F.transform(merged, turn))


def learned_spans(parts: Column) -> Column:
    """Start and end, in characters, of every learned piece."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part["text"])
        span = F.array(F.struct(state["at"].alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(part["learned"], F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(parts, start, add, lambda state: state["spans"])


def format_conversations(turns: DataFrame, work_dir: str) -> DataFrame:
    """conv_id, example (from 0), its ``formatted`` text and the ``learned`` spans of characters in it."""
    rows = numbered(turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                                 *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]),
                    f"{work_dir}/turns", ["turn", "role", "text"])
    held = rows.groupBy("conv_id", F.floor(F.col("place") / TURNS).alias("example")).agg(
        F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))
    # Each step is a column of its own row, so that none is computed twice.
    parts = held.select("conv_id", "example", F.explode(F.array(pieces(merge_turns("turns")))).alias("parts"))
    return parts.select("conv_id", "example", F.array_join("parts.text", "").alias("formatted"),
                        learned_spans(F.col("parts")).alias("learned"))


def read_back(examples: DataFrame) -> DataFrame:
    """The turns (role, text) of every example and its learned texts, from the formatted text and spans alone."""

    def turn(block: Column) -> Column:
        role, said = (F.split(block, SAYS, 2)[i] for i in (0, 1))
        texts = F.split(F.substring_index(said, CLOSE, 1), THEN, -1)
        return F.transform(texts, lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    blocks = F.slice(F.split("formatted", OPEN, -1), F.lit(2), F.size(F.split("formatted", OPEN, -1)))
    learned = F.transform("learned", lambda span: unescape(
        F.substring("formatted", span["start"] + 1, span["end"] - span["start"])))
    return examples.select("conv_id", "example", "formatted", F.flatten(F.transform(blocks, turn)).alias("turns"),
                           learned.alias("learned"))


def digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold when they are read back: the number and hash of its turns,
    the length and hash of its learned texts, and the length of all examples."""
    back = read_back(examples).select(
        "conv_id", "example", F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("turns").cast("long").alias("n_turns"), F.array_join("learned", "").alias("loss"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"))
    sums = back.groupBy("conv_id").agg(F.sum("n_turns").alias("n_turns"), F.sum(F.length("loss")).alias("loss_chars"),
                                       F.sum("formatted_chars").alias("formatted_chars"))
    hashes = sequence_hashes(back.select("conv_id", "example", *[F.col(c).cast("binary").alias(c) for c in ("turns", "loss")]),
                             ["conv_id"], "example", ["turns", "loss"])
    return sums.join(hashes, "conv_id").select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                               "formatted_chars")

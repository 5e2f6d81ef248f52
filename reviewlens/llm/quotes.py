"""Chat formatting: linking quotations to the messages they came from.

Quoted lines start with one `>` per level. Lines quoted at any level are looked up by hash among the
lines that earlier messages of their conversation wrote themselves. Where that leaves lines over, as
when a mail program wrapped them anew, the message's quotations are looked up again by every few
consecutive words, wherever the lines break. The message that supplied most of the shallowest level
found is the one replied to. Conversations then read in reply order, without the quotes.
"""

from __future__ import annotations

import re
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.batches import append_columns
from reviewlens.session import ensure_checkpoint_dir

QUOTE_MARKS = r"^((?:[ \t]*>)+)"
TURNS_PER_BLOCK = 4096
WINDOW_WORDS = 5
#: Scripts without spaces between words may break anywhere, so each of their characters is a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"


def quote_level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE_MARKS, 1), r"[^>]", ""))


def line_hashes(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, level, passage, chars): a hash of each line in small letters, with single spaces."""
    lines = messages.where("conv_id is not null and turn is not null").select("conv_id", "turn", F.explode(F.split("text", "\n")).alias("line"))
    bare = F.trim(F.regexp_replace(F.regexp_replace("line", QUOTE_MARKS, ""), r"\s+", " "))
    placed = lines.select("conv_id", "turn", quote_level(F.col("line")).alias("level"), F.xxhash64(F.lower(bare)).alias("passage"), F.length("line").alias("chars"))
    return placed.where(F.col("passage") != F.xxhash64(F.lit("")))


def make_splitter():
    marks, word = re.compile(QUOTE_MARKS), re.compile(f"[{UNSPACED}]|[^\\s{UNSPACED}]+")

    def split(texts: pa.Array) -> list:
        """Per text, its passages as level and words: runs of lines of one level, and short lines alone."""
        found = []
        for text in texts.to_pylist():
            lines = []
            for line in (text or "").split("\n"):
                quoted = marks.match(line)
                lines.append((quoted[0].count(">") if quoted else 0, word.findall(line[quoted.end() if quoted else 0 :].lower())))
            passages = []
            for level, run in groupby(lines, key=lambda x: x[0]):
                parts = [words for _, words in run if words]
                short = [words for words in parts if len(words) < WINDOW_WORDS] if len(parts) > 1 else []
                passages += [{"level": level, "words": words} for words in [[w for words in parts for w in words], *short] if words]
            found.append(passages)
        return [found]

    return split


def window_hashes(messages: DataFrame, unresolved: DataFrame) -> DataFrame:
    """(conv_id, turn, level, passage, chars): a hash of every few consecutive words of each passage.

    Covers the quotations of the `unresolved` messages (conv_id, turn) and all that their
    conversations wrote. Passages and lines of fewer words are hashed whole. `chars` counts what a
    window adds to the one before it, so windows that overlap don't count their words twice.
    """
    texts = messages.select("conv_id", "turn", "text").where("turn is not null and text is not null")
    texts = texts.join(unresolved.select("conv_id").distinct(), "conv_id", "left_semi")
    texts = texts.join(unresolved.withColumn("open", F.lit(True)), ["conv_id", "turn"], "left")
    split = append_columns(texts, ["text"], "passages array<struct<level:int,words:array<string>>>", make_splitter, keep=["conv_id", "turn", "open"])
    passages = split.select("conv_id", "turn", "open", F.inline("passages")).where("level = 0 or open")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW_WORDS + 1, F.lit(1)))

    def hashed(start: Column) -> Column:
        window = F.slice("words", start, WINDOW_WORDS)
        added = F.when(start == 1, F.length(F.array_join(window, ""))).otherwise(F.length(F.element_at(window, -1)))
        return F.struct(F.xxhash64(window).alias("passage"), added.alias("chars"))

    return passages.select("conv_id", "turn", "level", F.inline(F.transform(starts, hashed)))


def latest_source(passages: DataFrame) -> DataFrame:
    """For quoted passages: the latest earlier turn of the conversation that wrote the same one, or null.

    `passages` has conv_id, turn, level (0 for what the turn itself wrote), passage and chars. Turns
    are divided into blocks, so even a passage that a very long conversation repeats throughout is
    looked up in parts.
    """
    quoted = F.col("level") > 0
    found = passages.groupBy("conv_id", "turn", "passage", quoted.alias("quoted")).agg(F.min("level").alias("level"), F.max("chars").alias("chars"))
    found = found.withColumn("block", F.floor(F.col("turn") / TURNS_PER_BLOCK))
    written = F.when(~F.col("quoted"), F.col("turn"))
    within = Window.partitionBy("conv_id", "passage", "block").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("conv_id", "passage").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = found.groupBy("conv_id", "passage", "block").agg(F.max(written).alias("last")).withColumn("before", F.max("last").over(across)).drop("last")
    near = found.withColumn("near", F.max(written).over(within)).where("quoted").join(earlier, ["conv_id", "passage", "block"])
    return near.select("conv_id", "turn", "level", "chars", F.coalesce("near", "before").alias("source"))


def quotation_sources(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, level, chars, source) of all quoted passages that an earlier message wrote."""
    found = latest_source(line_hashes(messages)).groupBy("conv_id", "turn", "level", "source").agg(F.sum("chars").alias("chars")).checkpoint()
    unresolved = found.where("source is null").select("conv_id", "turn").distinct().checkpoint()
    if not unresolved.isEmpty():
        again = latest_source(window_hashes(messages, unresolved))
        found = found.join(unresolved, ["conv_id", "turn"], "left_anti").unionByName(again)
    return found.where("source is not null")


def thread_starts(replies: DataFrame) -> DataFrame:
    """(conv_id, turn, thread): the first message of each reply's chain.

    Each pass doubles the reach of the replies that haven't met their thread's start; the others
    are set aside, so one very long thread doesn't keep the rest busy.
    """
    active = replies.select("conv_id", "turn", F.col("reply_to").alias("thread")).checkpoint()
    settled = active.limit(0)
    while not active.isEmpty():
        above = active.unionByName(settled).select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("further"))
        reached = active.join(above, ["conv_id", "thread"], "left").checkpoint()
        settled = settled.unionByName(reached.where("further is null").select("conv_id", "turn", "thread"))
        active = reached.where("further is not null").select("conv_id", "turn", F.col("further").alias("thread"))
    return settled


def link_quotations(messages: DataFrame) -> DataFrame:
    """One row per message: conv_id, turn, role, reply_to, thread, quote_depth, body and formatted.

    Sorted by conv_id, thread and turn, messages stand in reply order: each thread together, and
    replies after what they answer. `thread` is the thread's first turn, the message's own if it
    quotes nothing known; `body` is the text without quoted lines; `formatted` puts the role's
    header before it. Null texts count as empty. Empty lines link nothing. Repeated rows stay, and
    messages with a null conv_id or turn are never linked.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    by_source = quotation_sources(messages).groupBy("conv_id", "turn", "level", "source").agg(F.sum("chars").alias("chars"))
    replies = by_source.groupBy("conv_id", "turn").agg(F.max(F.struct(-F.col("level"), "chars", "source"))["source"].alias("reply_to")).checkpoint()
    links = replies.join(thread_starts(replies), ["conv_id", "turn"])
    body = F.trim(F.array_join(F.filter(lines, lambda x: quote_level(x) == 0), "\n"))
    depth = F.array_max(F.transform(lines, quote_level))
    own = messages.select("conv_id", "turn", "role", depth.alias("quote_depth"), body.alias("body"))
    linked = own.join(links, ["conv_id", "turn"], "left")
    header = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"))
    return linked.select("conv_id", "turn", "role", "reply_to", F.coalesce("thread", "turn").alias("thread"), "quote_depth", "body", F.concat(header, "body").alias("formatted"))

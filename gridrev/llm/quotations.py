"""Conversations rebuilt from what replies quote.

Mail and forum replies repeat earlier messages behind ``>`` marks, one more for
each level.  The passages behind the marks, their lines and their sentences are
looked up among what messages say themselves, by a hash of their words, which
tells the message that a reply answers, also when it quotes only a part.  Following the answers up gives the conversation and the depth
of every message; the text that remains has no quotes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridrev.llm.saved import cut
from gridrev.llm.texts import map_texts

MARKS = re.compile(r"^(?:[ \t]*>)+[ \t]?")
INTRODUCTION = re.compile(r":[ \t]*$")
SENTENCE_END = r"(?<=[.!?\u2026\u3002\uff01\uff1f]) "
# Shorter parts of a quoted passage, such as "1." or "Hi Ann,", do not tell where it comes from.
MIN_PART_WORDS = 3


def split_quotes(text: str) -> tuple[str, list[str], list[dict]]:
    """What a message says itself, its passages, and the quoted passages with their levels.

    A passage ends at an empty line or where the level changes.  A line that
    ends in a colon right before a deeper quote introduces it and goes too.
    """
    own: list[str] = []
    passages: list[tuple[int, list[str]]] = [(0, [])]
    for line in text.split("\n"):
        marks = MARKS.match(line)
        level = marks[0].count(">") if marks else 0
        said = line[marks.end() :] if marks else line
        above, lines = passages[-1]
        if level > above and lines and INTRODUCTION.search(lines[-1]):
            lines.pop()
            if not above:
                own.pop()
        if level != passages[-1][0] or not said.strip():
            passages.append((level, []))
        if said.strip():
            passages[-1][1].append(said)
        if not level:
            own.append(line)
    full = [(level, "\n".join(lines)) for level, lines in passages if lines]
    quoted = [{"level": level, "passage": passage} for level, passage in full if level]
    return "\n".join(own).strip("\n"), [passage for level, passage in full if not level], quoted


def plain_words(passage: Column) -> Column:
    """A passage's words in lower case with single spaces between them."""
    return F.trim(F.regexp_replace(F.lower(passage), r"\s+", " "))


def parts(passage: Column) -> Column:
    """The lines and the sentences of a passage, as ``plain_words``."""
    return F.concat(F.transform(F.split(passage, "\n"), plain_words), F.split(plain_words(passage), SENTENCE_END))


def answered(messages: DataFrame) -> DataFrame:
    """``message, answers``: the earlier message in the same place that each reply quotes.

    Of all matches the least nested passage counts, then the one that the fewest
    messages say.  What several say stands for the first that says it as a
    whole passage, else for the first that says it at all.
    """
    place = ["place", "hash"]
    whole = F.array_distinct(F.transform("passages", lambda p: F.xxhash64(plain_words(p))))
    part = F.transform(F.flatten(F.transform("passages", parts)), lambda p: F.xxhash64(p))
    said = messages.select("place", "message", whole.alias("whole"), part.alias("part"))
    each = F.concat(
        F.transform("whole", lambda h: F.struct(h.alias("hash"), F.lit(True).alias("is_whole"))),
        F.transform(F.array_except("part", "whole"), lambda h: F.struct(h.alias("hash"), F.lit(False).alias("is_whole"))),
    )
    said = said.select("place", "message", F.inline(each))
    first = said.groupBy(*place).agg(
        F.count("message").alias("sayers"),
        F.min("message").alias("first"),
        F.min(F.when(F.col("is_whole"), F.col("message"))).alias("first_whole"),
    )
    quoted = messages.select("place", "message", F.explode("quoted").alias("q"))
    long_parts = F.filter(parts(F.col("q.passage")), lambda p: F.size(F.split(p, " ")) >= MIN_PART_WORDS)
    looked_up = F.array_distinct(F.concat(F.array(plain_words(F.col("q.passage"))), long_parts))
    quoted = quoted.select("place", "message", "q.level", F.explode(looked_up).alias("words"))
    quoted = quoted.select("place", F.xxhash64("words").alias("hash"), "message", "level")
    found = quoted.join(first, place).where(F.col("first") < F.col("message"))
    original = F.when(F.col("first_whole") < F.col("message"), F.col("first_whole")).otherwise(F.col("first"))
    best = F.min(F.struct("level", "sayers", original.alias("original")))
    return found.groupBy("place", "message").agg(best.alias("best")).select("place", "message", F.col("best.original").alias("answers"))


def rebuild_conversations(messages: DataFrame) -> DataFrame:
    """Every message without its quotes, with what it answers and where it stands.

    ``messages`` has ``place`` (where quoted messages are looked for, such as a
    mailing list), ``sent`` (their order there), ``message_id`` and ``text``.
    Returns ``place, message_id, sent, answers, conversation, depth, text``, one
    row per input row: the ``message_id`` that it answers (NULL if it quotes none),
    that of the conversation's first message, and the number of answers
    between.  Sorted by ``conversation, depth, sent`` a conversation reads in reply
    order.  NULL and empty texts answer nothing; repeated rows all stay and share
    their answer; rows with NULL keys belong together.
    """
    place, message = F.struct("place").alias("place"), F.struct("sent", "message_id").alias("message")
    keyed = messages.select(F.struct(place, message).alias("key"), "text")

    def split(batches: Iterator[list[str]]) -> Iterator[dict[str, list]]:
        for texts in batches:
            own, passages, quoted = zip(*map(split_quotes, texts)) if texts else ((), (), ())
            yield {"own": list(own), "passages": list(passages), "quoted": list(quoted)}

    columns = {"own": "string", "passages": "array<string>", "quoted": "array<struct<level:int,passage:string>>"}
    parsed = map_texts(keyed, split, columns, key="key")
    parsed = parsed.select("key.place", "key.message", *columns)
    parsed = cut(parsed)

    # Each message points up to what it answers; pointing to where that points doubles the reach.
    up = cut(answered(parsed).withColumn("depth", F.lit(1)))
    answers = up.drop("depth")
    while True:
        above = up.select("place", F.col("message").alias("answers"), F.col("answers").alias("higher"), F.col("depth").alias("more"))
        joined = up.join(above, ["place", "answers"], "left")
        up = cut(
            joined.select(
                "place",
                "message",
                F.coalesce("higher", "answers").alias("answers"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                F.col("higher").isNotNull().alias("moved"),
            )
        )
        if up.where("moved").isEmpty():
            break
        up = up.drop("moved")
    tops = up.select("place", "message", F.col("answers").alias("top"), "depth")
    rows = parsed.select("place", "message", "own").join(answers.join(tops, ["place", "message"]), ["place", "message"], "left")
    return rows.select(
        F.col("place.place").alias("place"),
        F.col("message.message_id").alias("message_id"),
        F.col("message.sent").alias("sent"),
        F.col("answers.message_id").alias("answers"),
        F.coalesce(F.col("top.message_id"), F.col("message.message_id")).alias("conversation"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        F.col("own").alias("text"),
    )

"""Chat formatting by prefix-target expansion: every assistant turn is an example.

An example holds all preceding turns as context and one reply, the only part
that is trained on. Turns are formatted once, as segments of their
conversation; an example is the stretch from the conversation's start to the
end of its reply. ``example_texts`` writes every example out for trainers, and
``digest_examples`` reads the written examples back.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: The template: a turn is "<|turn|>role\n", its text and "<|end|>\n".
TURN, ROLE_END, TURN_END = "<|turn|>", "\n", "<|end|>\n"
#: What chat templates use as control strings after an opening bracket: "<|", "<s>", "</s>", "[INST]", "[/INST]".
CONTROL = r"(\||/?s>|/?INST\])"
#: Examples are handed on in batches of about so many characters.
_BATCH_CHARS = 1 << 24


def escape(text: Column) -> Column:
    r"""Make control strings inside a text harmless: ``\`` is put after their bracket, one more where some stand there."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"([<\[])\\(\\*)" + CONTROL, r"\1\2\3", text)


def prefix_target_examples(turns: DataFrame) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``) into segments and examples.

    One row per turn, in order of ``turn`` (ties by role and text): ``conv_id``,
    ``segment`` (from 0), ``text``, ``start`` (characters of the conversation
    before it), ``example`` and ``loss_start``/``loss_end``. Example e is the
    conversation from 0 to the end of the segment with ``example`` = e, trained
    on the characters from ``loss_start`` to ``loss_end``. Turns after the last
    reply close the conversation with an example without a loss span. Null
    roles and texts count as empty; line breaks in a role become spaces.
    """
    role = F.translate(escape(F.coalesce("role", F.lit(""))), "\n", " ")
    head = F.concat(F.lit(TURN), role, F.lit(ROLE_END))
    body = escape(F.coalesce("text", F.lit("")))
    order = [F.col("turn").asc_nulls_first(), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    rows = W.partitionBy("conv_id").orderBy(*order)
    so_far = rows.rowsBetween(W.unboundedPreceding, -1)
    is_reply = F.coalesce(F.col("role") == "assistant", F.lit(False))
    segments = (turns.select("conv_id", F.row_number().over(rows).alias("_n"), is_reply.alias("_reply"),
                             F.length(head).alias("_head"), F.length(body).alias("_body"),
                             F.concat(head, body, F.lit(TURN_END)).alias("text"),
                             F.lead(F.lit(1)).over(rows).isNull().alias("_last"),
                             F.coalesce(F.sum(is_reply.cast("int")).over(so_far), F.lit(0)).alias("_replies"),
                             F.coalesce(F.sum(F.length(head) + F.length(body) + len(TURN_END)).over(so_far),
                                        F.lit(0)).alias("start")))
    begin = F.when(F.col("_reply"), F.col("start") + F.col("_head"))
    return segments.select("conv_id", (F.col("_n") - 1).alias("segment"), "text", "start",
                           F.when(F.col("_reply") | F.col("_last"), F.col("_replies")).alias("example"),
                           begin.alias("loss_start"), (begin + F.col("_body")).alias("loss_end"))


def _ordered(segments: DataFrame) -> DataFrame:
    """Every conversation's segments in one task and in order; ids as text, so that a missing one stays null."""
    return (segments.withColumn("conv_id", F.col("conv_id").cast("string"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "segment"))


def _written_examples(batches):
    """Write out the examples of ordered segments one at a time: (conv_id, example, text, loss_start, loss_end)."""
    current, context = None, []
    for batch in batches:
        for conv, text, example, a, b in batch[["conv_id", "text", "example", "loss_start",
                                                "loss_end"]].itertuples(index=False):
            if current != (conv,):
                current, context = (conv,), []
            context.append(text)
            if pd.notna(example):
                context = ["".join(context)]
                loss = (int(a), int(b)) if pd.notna(a) else (None, None)
                yield conv, int(example), context[0], *loss


def example_texts(segments: DataFrame) -> DataFrame:
    """Write every example out as one string: ``conv_id``, ``example``, ``text``, ``loss_start``, ``loss_end``.

    Context is repeated for every reply, so a conversation's output grows with the square of its turns.
    """

    def write(batches):
        rows, size = [], 0
        for example in _written_examples(batches):
            rows.append(example)
            size += len(example[2])
            if size > _BATCH_CHARS:
                yield pd.DataFrame(rows, columns=columns).astype({"loss_start": "Int64", "loss_end": "Int64"})
                rows, size = [], 0
        yield pd.DataFrame(rows, columns=columns).astype({"loss_start": "Int64", "loss_end": "Int64"})

    columns = ["conv_id", "example", "text", "loss_start", "loss_end"]
    return (_ordered(segments)
            .mapInPandas(write, "conv_id string, example long, text string, loss_start long, loss_end long")
            .withColumn("conv_id", F.col("conv_id").cast("long")))


def parse_segment(segment: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    role, _, body = segment[len(TURN):].partition(ROLE_END)
    return unescape(role), unescape(body[:-len(TURN_END)])


def digest_examples(segments: DataFrame) -> DataFrame:
    """Write every example out with its context, read it back and digest what the conversations say.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text,
    line break per turn, read from the example that ends the conversation),
    ``loss_chars``, ``loss_sha256`` (the text under each example's loss span)
    and ``formatted_chars`` (the length of all examples). A task holds one
    example at a time.
    """

    def close(conv, last: str, trained: list, formatted: int):
        turns, said = 0, hashlib.sha256()
        for turn in last.split(TURN)[1:]:
            role, body = parse_segment(TURN + turn)
            turns += 1
            said.update(f"{role}\n{body}\n".encode())
        return conv, turns, said.hexdigest(), trained[0], trained[1].hexdigest(), formatted

    def read(batches):
        done, current, last, trained, formatted = [], None, "", [0, hashlib.sha256()], 0
        for conv, _, text, a, b in _written_examples(batches):
            if current != (conv,):
                if current:
                    done.append(close(*current, last, trained, formatted))
                current, trained, formatted = (conv,), [0, hashlib.sha256()], 0
                if len(done) >= 1000:
                    yield pd.DataFrame(done, columns=columns)
                    done = []
            last, formatted = text, formatted + len(text)
            if a is not None:
                reply = unescape(text[a:b])
                trained[0] += len(reply)
                trained[1].update(reply.encode())
        if current:
            done.append(close(*current, last, trained, formatted))
        yield pd.DataFrame(done, columns=columns)

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return (_ordered(segments)
            .mapInPandas(read, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, "
                               "loss_sha256 string, formatted_chars long")
            .withColumn("conv_id", F.col("conv_id").cast("long")))

"""Formatting conversations for training, and reading the formatted text back.

A message holds typed parts in order: text, or an attached image, sound or
document.  They are visited in order and become one text; an attachment becomes a
placeholder and is recorded with its reference and the number of tokens that the
placeholder stands for.  Marks separate the turns.  Where a message itself
contains one of the marks, an invisible word joiner is put behind the mark's first
character, so no message can open or close a turn; reading takes it out again.

The result has one row per turn.  A conversation's text is its turns' ``formatted``
in order, so that even one with very many turns never has to fit into one row.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks of this template: around a turn's role, behind its text, for attachments.
TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
#: Marks of widespread chat templates, which a tokenizer may treat as control tokens.
FOREIGN_MARKS = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>",
                 "<|endoftext|>", "<|startoftext|>", "<unk>", "<pad>")
#: Invisible character that breaks a mark inside a message.
JOINER = "\u2060"
#: Tokens that an attachment takes: of an image per tile, of a sound per second, of
#: a document per page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1024}

_MARKS = "|".join(re.escape(m[1:]) for m in (TURN, BODY, END, *PLACEHOLDERS.values(), *FOREIGN_MARKS))

PART = "struct<kind:string,text:string,ref:string,units:bigint>"


def text_part(text: Column) -> Column:
    """A message's parts where it has text only."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.cast("string").alias("text"),
                            none.cast("string").alias("ref"), none.cast("bigint").alias("units")))


def escaped(text: Column) -> Column:
    """The text with each mark in it broken; ``unescaped`` gives the text back.

    Marks that already hold joiners get one more, so every text survives.
    """
    return F.regexp_replace(text, f"([<\\[])({JOINER}*)(?=(?:{_MARKS}))", f"$1$2{JOINER}")


def unescaped(text: str) -> str:
    return re.sub(f"([<\\[]{JOINER}*){JOINER}(?=(?:{_MARKS}))", r"\1", text)


def _flattened(parts: Column) -> Column:
    """The parts as one text, with placeholders; a part of unknown kind is nothing.

    Neighbouring texts are joined before they are escaped, so that no mark can be put
    together from the end of one and the beginning of the next.
    """
    def visit(seen: Column, part: Column) -> Column:
        placeholder = F.coalesce(*[F.when(part["kind"] == kind, F.lit(p)) for kind, p in PLACEHOLDERS.items()])
        text = F.coalesce(F.when(part["kind"] == "text", part["text"]), F.lit(""))
        return F.when(placeholder.isNull(), F.struct(seen["done"].alias("done"), F.concat(seen["text"], text).alias("text"))
                      ).otherwise(F.struct(F.concat(seen["done"], escaped(seen["text"]), placeholder).alias("done"),
                                           F.lit("").alias("text")))

    return F.aggregate(parts, F.struct(F.lit("").alias("done"), F.lit("").alias("text")), visit,
                       lambda seen: F.concat(seen["done"], escaped(seen["text"])))


def _attached(part: Column) -> Column:
    """Reference and token count of an attachment; a missing size counts as one unit."""
    per_unit = F.coalesce(*[F.when(part["kind"] == kind, F.lit(n)) for kind, n in TOKENS_PER_UNIT.items()])
    return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"),
                    (per_unit * F.greatest(F.coalesce(part["units"], F.lit(1)), F.lit(1))).cast("bigint").alias("n_tokens"))


def format_turns(turns: DataFrame) -> DataFrame:
    """Formats messages of ``conv_id, turn, role, parts``; other columns are ignored.

    ``parts`` is an array of ``PART``.  Returns ``conv_id, turn, role, formatted``,
    ``loss_start`` and ``loss_end``, the code points of ``formatted`` that training
    learns (an assistant's message; equal where there is nothing to learn), and
    ``attachments`` in order.  A null role, message or part counts as empty.
    Repeated rows are repeated turns.
    """
    parts = F.filter(F.coalesce("parts", F.array().cast(f"array<{PART}>")), lambda p: p.isNotNull())
    body = _flattened(parts)
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(TURN), escaped(role), F.lit(BODY))
    learned = F.when(role == "assistant", F.length(body)).otherwise(0)
    attached = F.filter(parts, lambda p: p["kind"].isin(list(PLACEHOLDERS)))
    return turns.select(
        "conv_id", "turn", "role", F.concat(head, body, F.lit(END)).alias("formatted"),
        F.length(head).alias("loss_start"), (F.length(head) + learned).alias("loss_end"),
        F.transform(attached, _attached).alias("attachments"))


_READ = re.compile(f"{re.escape(TURN)}(.*?){re.escape(BODY)}(.*){re.escape(END)}", re.DOTALL)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads turns sorted by conversation, holding one turn and running digests."""
    current, state, done = None, None, []

    def flush() -> pa.RecordBatch:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=names)
        done.clear()
        return batch

    def close() -> None:
        n, turns, chars, loss, total = state
        done.append((current, n, turns.hexdigest(), chars, loss.hexdigest(), total))

    for batch in batches:
        for row in batch.to_pylist():
            if state is None or row["conv_id"] != current:
                if state is not None:
                    close()
                current, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            text = row["formatted"]
            role, message = map(unescaped, _READ.fullmatch(text).groups())
            learned = unescaped(text[row["loss_start"]:row["loss_end"]])
            state[0] += 1
            state[1].update(f"{role}\n{message}\n".encode())
            state[2] += len(learned)
            state[3].update(learned.encode())
            state[4] += len(text)
        if len(done) >= 10_000:
            yield flush()
    if state is not None:
        close()
    if done:
        yield flush()


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats text conversations, reads them back and sums up each.

    Takes ``conv_id, turn, role, text``.  Returns per conversation ``n_turns``, the
    SHA-256 of its roles and messages as read back (``turns_sha256``), characters
    and SHA-256 of what training learns, and ``formatted_chars``.  Turns with one
    number are taken by role and text.  A conversation streams through one task in
    order, as its digest demands, and takes no more memory than its longest turn.
    """
    formatted = format_turns(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    ordered = (formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted"))
    return ordered.mapInArrow(_digests, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                        "loss_sha256 string, formatted_chars bigint")

"""Conversations as training text that parses back into the same turns."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.tables import text_or_empty
from vigil.session import ship_package

#: A turn is START role newline text STOP.
START, STOP = "<s>", "</s>"
#: Control strings of common chat templates, with any backslashes that escaping has put into them.
CONTROL = re.compile(r"(<<?|\[)(\\*)(/?s>|/?INST\]|/?SYS>>|\|[a-z_]+\|>)")
TURN = re.compile(rf"{re.escape(START)}([^\n]*)\n(.*?){re.escape(STOP)}", re.S)
#: The role whose texts a model learns to write.
LEARNED = "assistant"


def escape(text: str) -> str:
    """Put one more backslash into every control string, so that none is left as it was."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Take one backslash out of every control string."""
    return CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def _role_escape(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_unescape(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of formatted text.  Raises ValueError where it breaks the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        found = TURN.match(formatted, at)
        if not found or any(not m[2] for part in found.groups() for m in CONTROL.finditer(part)):
            raise ValueError(f"no turn at character {at}")
        turns.append((_role_unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def format_turn(role: str, text: str) -> tuple[str, int]:
    """A turn as formatted text, and where its text starts there.

    The turn is written as it is and parsed back; unless that gives the same role and text, what
    conflicts with the grammar is escaped.
    """
    for shown_role, shown_text in ((role, text), (_role_escape(role), escape(text))):
        head = f"{START}{shown_role}\n"
        formatted = head + shown_text + STOP
        try:
            if parse(formatted) == [(role, text)]:
                return formatted, len(head)
        except ValueError:
            pass
    raise AssertionError("an escaped turn always parses back")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format each row of ``turns`` (conv_id, turn, role, text); a conversation is its rows' text in order.

    Returns conv_id, place (0, 1, ... in the conversation), formatted, and loss_start and loss_end:
    the characters of ``formatted`` that a model learns to write, an assistant's text, or 0 and 0.
    A conversation's rows stay together and in order of turn, role and text, and are streamed, so
    no conversation has to fit into memory.  Null roles and texts count as empty; null turns come
    first; repeated rows are repeated turns.
    """
    ship_package(turns.sparkSession)
    # ids travel as text, so that nulls among them do not turn the others into fractions
    ordered = turns.select(
        F.col("conv_id").cast("string").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), text_or_empty().alias("text"),
    ).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, place = object(), 0
        for batch in batches:
            rows = []
            for conv, role, text in batch[["conv_id", "role", "text"]].itertuples(index=False, name=None):
                last, place = conv, place + 1 if conv == last else 0
                formatted, start = format_turn(role, text)
                loss = (start, len(formatted) - len(STOP)) if role == LEARNED else (0, 0)
                rows.append((conv, place, formatted, *loss))
            yield pd.DataFrame(rows, columns=["conv_id", "place", "formatted", "loss_start", "loss_end"])

    return ordered.mapInPandas(render, "conv_id string, place long, formatted string, loss_start long, loss_end long").withColumn("conv_id", F.col("conv_id").cast("long"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest each: what its turns say and what is learned.

    Takes the rows of format_conversations as they come.  Columns: conv_id, n_turns, turns_sha256
    (role, newline, text, newline of each turn), loss_chars and loss_sha256 (the unescaped text
    under the loss mask), formatted_chars.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_row = None

        def closed() -> tuple:
            conv, n, turns, loss_chars, loss, chars = open_row
            return conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        for batch in batches:
            done = []
            for conv, place, text, start, end in batch[["conv_id", "place", "formatted", "loss_start", "loss_end"]].itertuples(index=False, name=None):
                if place == 0:
                    if open_row:
                        done.append(closed())
                    open_row = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in parse(text):
                    open_row[1] += 1
                    open_row[2].update(f"{role}\n{said}\n".encode())
                learned = unescape(text[start:end])
                open_row[3] += len(learned)
                open_row[4].update(learned.encode())
                open_row[5] += len(text)
            yield pd.DataFrame(done, columns=columns)
        if open_row:
            yield pd.DataFrame([closed()], columns=columns)

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    keyed = formatted.withColumn("conv_id", F.col("conv_id").cast("string"))
    found = keyed.mapInPandas(digest, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return found.withColumn("conv_id", F.col("conv_id").cast("long"))

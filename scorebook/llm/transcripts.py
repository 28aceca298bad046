"""Recover the turns and roles of chat transcripts with a hidden Markov model over their lines."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROLES = ("user", "assistant", "system")

#: Speaker names in front of a line, by role.
_SPEAKERS = {"user": 0, "human": 0, "question": 0, "q": 0, "customer": 0, "prompter": 0,
             "assistant": 1, "ai": 1, "bot": 1, "answer": 1, "a": 1, "model": 1, "agent": 1, "system": 2, "instructions": 2}
_MARKER = re.compile(r"^\s*(?:<\|(\w+)\|>|#{1,6}\s*(\w+)\s*:?\s*$|\**\[?(\w+)\]?\**\s*:\**(?=\s|$))\s*")
_SYMBOLS = 5 * 2 * 2 * 3

#: States are a role on the first line of its turn, then a role on a later line.
_STATES = 2 * len(ROLES)


def read_line(line: str, after_blank: bool) -> tuple[int, str]:
    """What the model sees of a line, and the line without its speaker marker.

    The symbol says whose marker it is (an unknown name, or none, are cases of
    their own), if nobody's known whether a blank line stands before, whether it
    asks, and how long it is. Only known speakers' markers are cut off.
    """
    found = _MARKER.match(line)
    name = next(filter(None, found.groups()), "").lower() if found else ""
    speaker = _SPEAKERS.get(name, 3 if name else 4)
    length = 0 if len(line) < 40 else 1 if len(line) < 200 else 2
    symbol = ((speaker * 2 + (after_blank and speaker > 2)) * 2 + line.rstrip().endswith("?")) * 3 + length
    return symbol, line[found.end():] if speaker < 3 else line


def _observe(transcript: str) -> tuple[list[int], list[str]]:
    """Symbols and texts of the lines that are not blank; a text begins with the line breaks of the blank lines before it."""
    symbols, texts, blanks = [], [], 0
    for line in transcript.split("\n"):
        if line.strip():
            symbol, text = read_line(line, blanks > 0)
            symbols.append(symbol)
            texts.append("\n" * blanks + text)
            blanks = 0
        else:
            blanks += 1
    return symbols, texts


@dataclass
class RoleModel:
    """Log probabilities of the first state, of each next state, and of each symbol in a state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def states(self, symbols: list[int]) -> list[int]:
        """The likeliest states (Viterbi)."""
        best, back = self.start + self.emit[:, symbols[0]], []
        for symbol in symbols[1:]:
            ways = best[:, None] + self.move
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + self.emit[:, symbol]
        path = [int(best.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]


def fit_roles(transcripts: list[str], roles: list[list[int]], smoothing: float = 0.1) -> RoleModel:
    """Fit by counting. ``roles`` has a state for each line that is not blank: the role, plus 3 on later lines of a turn.

    A transcript with another number of such lines is left out.
    """
    start, move, emit = np.full(_STATES, smoothing), np.full((_STATES, _STATES), smoothing), np.full((_STATES, _SYMBOLS), smoothing)
    for transcript, states in zip(transcripts, roles):
        symbols = _observe(transcript)[0]
        if states and len(states) == len(symbols):
            start[states[0]] += 1
            np.add.at(move, (states[:-1], states[1:]), 1)
            np.add.at(emit, (states, symbols), 1)
    start[len(ROLES):] = 1e-12
    for role in range(len(ROLES)):  # a later line continues the turn before it
        for state in range(_STATES):
            move[state, len(ROLES) + role] *= state % len(ROLES) == role
    with np.errstate(divide="ignore"):
        return RoleModel(*(np.log(x / x.sum(axis=-1, keepdims=True)) for x in (start, move, emit)))


def fit_on_sample(labelled: DataFrame, sample: int = 5_000) -> RoleModel:
    """Fit to about ``sample`` rows with ``transcript`` and ``states``, drawn by a hash of the transcript.

    Only drawn rows leave their tasks. All rows are drawn if there are fewer.
    """
    share = sample / max(labelled.count(), sample)
    drawn = labelled.where(F.pmod(F.xxhash64("transcript"), F.lit(1_000_000)) < int(share * 1_000_000)).select("transcript", "states")
    rows = drawn.limit(2 * sample).collect()
    return fit_roles([r.transcript for r in rows], [r.states for r in rows])


def parse(transcript: str, model: RoleModel) -> list[dict[str, str]]:
    """Turns of a transcript with role and text; without any text, none."""
    symbols, texts = _observe(transcript)
    turns: list[dict[str, str]] = []
    for state, text in zip(model.states(symbols) if symbols else [], texts):
        if state < len(ROLES):
            turns.append({"role": ROLES[state], "text": text.strip()})
        else:
            turns[-1]["text"] = f"{turns[-1]['text']}\n{text.rstrip()}".lstrip("\n")
    return turns


def render(turns: list[dict[str, str]]) -> str:
    """Turns in one form: a role marker, the text, an end marker."""
    return "".join(f"<|{t['role']}|>\n{t['text']}<|end|>\n" for t in turns)


def format_chats(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """Replace ``transcript`` by ``turns`` (role, text) and ``chat``, their canonical form; other columns stay.

    A null or empty transcript has no turns and an empty chat.
    """
    kept = [f for f in transcripts.schema if f.name != "transcript"]
    names = [*(f.name for f in kept), "turns", "chat"]
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    shared = transcripts.sparkSession.sparkContext.broadcast(model)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [parse(t or "", shared.value) for t in batch.column("transcript").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(turns, kind),
                                              pa.array([render(t) for t in turns], pa.string())], names)

    turn = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    schema = T.StructType([*kept, T.StructField("turns", T.ArrayType(turn)), T.StructField("chat", T.StringType())])
    return transcripts.mapInArrow(convert, schema)

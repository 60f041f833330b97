"""Chat formatting with any template, which is only ever called and never looked into.

Rendering ever longer beginnings of a conversation and comparing each output with the one before
shows which span every turn adds. A template whose output doesn't extend the one before rewrites
history; its spans would be wrong for training, so such conversations are marked instead.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Message = dict[str, str]
Template = Callable[[list[Message]], str]

_PROBE = "\ue000"       # stands for a turn's text, to see what the template puts around it
_CONTROLS = ("[INST]", "[/INST]", "[OTHER ", "</s>")
_NAMES = "|".join(re.escape(c[1:]) for c in _CONTROLS)
_ESCAPE = re.compile(rf"([\[<])(\\*)(?={_NAMES})")
_UNESCAPE = re.compile(rf"([\[<])\\(\\*)(?={_NAMES})")
_TURN = re.compile(r"\[INST\] (?P<user>.*?) \[/INST\]|\[OTHER (?P<role>[^\]]*)\] (?P<other>.*?)</s>| (?P<assistant>.*?)</s>", re.S)


def escape(text: str) -> str:
    """Put a backslash into every control string, and one more into those that have some."""
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def instruction_template(messages: list[Message]) -> str:
    """Users between ``[INST]`` and ``[/INST]``, the assistant's turns up to ``</s>``, others by name."""
    out = []
    for m in messages:
        text = escape(m["content"])
        if m["role"] == "user":
            out.append(f"[INST] {text} [/INST]")
        elif m["role"] == "assistant":
            out.append(f" {text}</s>")
        else:
            out.append(f"[OTHER {quote(m['role'], safe='')}] {text}</s>")
    return "".join(out)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts from the output of :func:`instruction_template`."""
    turns = []
    for m in _TURN.finditer(formatted):
        kind = next(k for k in ("user", "other", "assistant") if m[k] is not None)
        turns.append((unquote(m["role"]) if kind == "other" else kind, unescape(m[kind])))
    return turns


def render(messages: list[Message], template: Template = instruction_template
           ) -> tuple[str, list[int], list[tuple[int, int]], bool]:
    """The output, where each turn begins, the assistant's text spans, and whether history is rewritten."""
    before, starts, loss = "", [], []
    for k, message in enumerate(messages):
        after = template(messages[:k + 1])
        if not after.startswith(before):
            return template(messages), [], [], True
        starts.append(len(before))
        if message["role"] == "assistant":
            probed = template([*messages[:k], {**message, "content": _PROBE}])
            head, _, tail = probed[len(before):].rpartition(_PROBE)
            loss.append((len(before) + len(head), len(after) - len(tail)))
        before = after
    return before, starts, loss, False


def format_conversations(turns: DataFrame, template: Template = instruction_template) -> DataFrame:
    """One formatted text per ``conv_id`` from rows with ``turn``, ``role`` and ``text``.

    Turns go by number, equal ones by role and text; repeated rows are turns of their own. Null roles
    and texts are empty. ``turn_starts`` and ``loss_starts``/``loss_ends`` count code points; they are
    empty where ``rewrites_history`` is true.
    """
    def format_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for rows in batch.column("turns").to_pylist():
                text, starts, loss, rewrites = render(
                    [{"role": r["role"] or "", "content": r["text"] or ""} for r in rows], template)
                out.append((text, starts, [a for a, _ in loss], [b for _, b in loss], rewrites))
            places = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(x, t) for x, t in zip(
                    zip(*out) if out else [[]] * 5, (pa.string(), places, places, places, pa.bool_())))],
                names=["conv_id", "formatted", "turn_starts", "loss_starts", "loss_ends", "rewrites_history"])

    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return grouped.mapInArrow(
        format_batch, "conv_id long, formatted string, turn_starts array<long>, loss_starts array<long>, "
                      "loss_ends array<long>, rewrites_history boolean")


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Turns and loss text read back from formatted conversations, as counts and SHA-256 digests."""
    import hashlib

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, starts, ends in zip(*(batch.column(c).to_pylist() for c in ("formatted", "loss_starts", "loss_ends"))):
                turns = read_turns(text)
                loss = "".join(unescape(text[a:b]) for a, b in zip(starts, ends))
                out.append((len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                            len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(x, t) for x, t in zip(zip(*out) if out else [[]] * 5, kinds))],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long")

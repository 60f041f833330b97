"""Personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Exact patterns find what is written in the usual way. Anything that may be the same in another notation is
proposed too, as overlapping spans, and boosted trees judge these by their format and what stands around
them. The trees learn from the texts themselves: spans of the exact patterns are rewritten in other notations
where they stand, and spoiled ones and the other numbers of the texts show what to leave alone. Thresholds are
set for each kind on texts held out from fitting, so that most of what is added there is right; spans that are
more likely something else never pass.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.scratch import new_folder, stored
from loanlens.llm.words import slices
from loanlens.modeling.gbt import fit_classifier, save_model, score, tree_nodes
from loanlens.sources.tables import read_source

KINDS = ("email", "ip", "card", "phone")
TREES, TREE_DEPTH, STEP = 30, 4, 0.2
PRECISION = 0.95                # of the spans added on held-out texts
_CONTEXT = 40                   # characters before a span in which words are looked for
_SLICE_BYTES = 1 << 20
_APART = "\0" * 64              # texts joined by this don't see each other, as NUL counts as a space but belongs to no span

# Possessive and cut so that no text takes more than linear time.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# An at sign or word, what may follow it, and domain labels joined by dots that may be spelt out.
_AT = re.compile(r"(?:@|(?<=[ \[({<])at(?=[ \])}>]))")
_SPELT_DOMAIN = re.compile(r"[ \])}>]{0,2}([A-Za-z0-9-]{1,63}(?:(?:\.| ?[\[({<] ?(?:\.|dot) ?[\])}>] ?| (?:\.|dot) )[A-Za-z0-9-]{1,63}){1,5})")
# Words that announce each kind, in the languages most often seen, and words of other numbers.
_CUES = [re.compile(rf"(?i)\b(?:{words})") for words in (
    "e-?mail|mail|contact|write|kontakt|correo|courriel|escrib",
    "ip|host|server|address|login|adresse|serveur|servidor",
    "card|visa|master|credit|amex|karte|carte|tarjeta",
    "tel|phone|call|fax|mobile|cell|ruf|handy|appel|llam|whatsapp",
    "version|isbn|order|invoice|page|no\\.|nr|part|item|date|id\\b|total|sum")]

# Kinds of characters; any other, and all beyond ASCII, count as letters.
_SPACE, _DIGIT, _SEPARATOR, _OPEN, _MARK = 1, 2, 3, 4, 5
_CLASS = np.zeros(129, np.uint8)
for _kind, _characters in ((_SPACE, " \t\n\r\0"), (_DIGIT, "0123456789"), (_SEPARATOR, ".-/"), (_OPEN, "()[]"), (_MARK, "$#%*=\"'_:;,!?&<>{}|@+")):
    _CLASS[[ord(c) for c in _characters]] = _kind
_FEATURES = ("kind", "digits", "groups", "longest", "shortest", "first", "last", "separators", "gap", "luhn", "largest", "opened",
             "style", "labels", "ending", "before", "after", "cue", "other_cue", "near_digits")


def luhn(digits: str) -> bool:
    """Whether the last digit is the checksum that payment cards have."""
    twice = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (twice + sum(map(int, digits[-1::-2]))) % 10 == 0


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, end and kind of everything in its usual notation, leftmost first and apart within a kind."""
    spans, end = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            spans.append((start, end := m.end(), 0))
    spans += [(*m.span(), 1) for m in _IP.finditer(text)
              if all(len(part) < 4 and int(part) < 256 for part in (p.lstrip("0") or "0" for p in m[0].split(".")))]
    for kind, pattern, low, high in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
        for m in pattern.finditer(text):
            if low <= m.end() - m.start() and low <= len(digits := re.sub("[^0-9]", "", m[0])) <= high and (kind == 3 or luhn(digits)):
                spans.append((*m.span(), kind))
    return sorted(spans)


def _propose_numbers(text: str, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of one to six groups of digits with few separators between them, and their features."""
    kinds = _CLASS[np.minimum(codes, 128)]
    digit = np.concatenate([[False], kinds == _DIGIT, [False]])
    starts, ends = np.flatnonzero(digit[1:-1] & ~digit[:-2]), np.flatnonzero(digit[1:-1] & ~digit[2:]) + 1
    spans, features = [np.zeros((0, 2), np.int64)], [np.zeros((0, len(_FEATURES)))]
    if not len(starts):
        return spans[0], features[0]
    size, places = ends - starts, np.flatnonzero(digit[1:-1])
    values = codes[places].astype(np.int64) - ord("0")
    first_digit = np.concatenate([[0], np.cumsum(size)])
    # Checksum digits with either every even or every odd place doubled, as running sums.
    doubled = np.where(values > 4, 2 * values - 9, 2 * values)
    even = np.arange(len(values)) % 2 == 0
    sums = np.zeros((2, len(values) + 1), np.int64)
    np.cumsum([np.where(even, doubled, values), np.where(even, values, doubled)], axis=1, out=sums[:, 1:])
    value = np.full(len(starts), 1000)
    for n in (1, 2, 3):
        some = np.flatnonzero(size == n)
        value[some] = sum(values[first_digit[some] + k] * 10 ** (n - 1 - k) for k in range(n))
    # Which separators lie between a group and the next one; -1 if anything else does.
    gap, between = np.append(starts[1:], len(codes) + 9) - ends, np.zeros(len(starts), np.int64)
    for k in range(3):
        at = kinds[np.minimum(ends + k, len(kinds) - 1)]
        bit = np.select([at == _SPACE, at == _OPEN, codes[np.minimum(ends + k, len(kinds) - 1)] == ord("-"), at == _SEPARATOR], [1, 2, 4, 8], -64)
        between = np.where(k < gap, np.where((bit < 0) | (between < 0), -1, between | bit), between)
    linked = (gap <= 3) & (between >= 0)
    begins = np.flatnonzero(np.concatenate([[True], ~linked[:-1]]))      # context is looked up once for linked groups
    cues = np.array([[bool(cue.search(text, max(0, at - _CONTEXT), at)) for cue in _CUES] for at in starts[begins].tolist()])
    around = lambda at: np.where((at >= 0) & (at < len(kinds)), kinds[np.clip(at, 0, len(kinds) - 1)], _SPACE)

    group = np.arange(len(starts))
    longest, shortest, largest, used, widest = size.copy(), size.copy(), value.copy(), np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
    for k in range(1, 7):
        last = group + k - 1
        digits = first_digit[last + 1] - first_digit[group]
        for kind, fits in ((1, (k == 4) & (longest <= 3)), (2, (digits >= 13) & (digits <= 19) & (shortest >= 2)),
                           (3, (digits >= 9) & (digits <= 15))):
            some = np.flatnonzero(fits & np.ones(len(group), bool))
            if not len(some):
                continue
            a, b = group[some], last[some]
            opened = np.isin(codes[np.maximum(starts[a] - 1, 0)], [ord("+"), ord("(")]) & (starts[a] > 0) & (kind == 3)
            start, end = starts[a] - opened, ends[b]
            parity = (first_digit[b + 1] - 1) % 2                        # the last digit is not doubled
            check = np.where(parity == 0, sums[1][first_digit[b + 1]] - sums[1][first_digit[a]], sums[0][first_digit[b + 1]] - sums[0][first_digit[a]])
            cue = cues[np.searchsorted(begins, a, side="right") - 1]
            near = np.searchsorted(places, end + 20) - np.searchsorted(places, start - 20) - digits[some]
            zero = np.zeros(len(some))
            features.append(np.column_stack([
                zero + kind, digits[some], zero + k, longest[some], shortest[some], size[a], size[b], used[some], widest[some], check % 10 == 0,
                largest[some], opened, zero, zero, zero, around(start - 1), around(end), cue[:, kind], cue[:, 4], near]))
            spans.append(np.column_stack([start, end]))
        # Go on with the groups that have one more linked to them.
        keep = np.flatnonzero(linked[last] & (last + 1 < len(starts)) & (digits < 19))
        more, group = last[keep] + 1, group[keep]
        longest, shortest = np.maximum(longest[keep], size[more]), np.minimum(shortest[keep], size[more])
        largest, used, widest = np.maximum(largest[keep], value[more]), used[keep] | between[more - 1], np.maximum(widest[keep], gap[more - 1])
    return np.concatenate(spans), np.concatenate(features)


def _propose_addresses(text: str, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that may be e-mail addresses, with at sign or dots spelt out or in brackets, and their features."""
    spans, features = [], []
    for m in _AT.finditer(text):
        domain = _SPELT_DOMAIN.match(text, m.end())
        end = m.start()
        while end > 0 and m.start() - end < 2 and text[end - 1] in " [({<":
            end -= 1
        start = end
        while start > 0 and end - start < 64 and text[start - 1] in _LOCAL:
            start -= 1
        if domain and start < end:
            labels = re.split(r"[^A-Za-z0-9-]+(?:dot[^A-Za-z0-9-]+)?", domain[1])
            style = (m[0] == "at") + 2 * (text[m.start() - 1] in "[({<") + 4 * ("dot" in domain[1]) + 8 * any(c in domain[1] for c in "[({<")
            around = [_SPACE if not 0 <= at < len(codes) else _CLASS[min(int(codes[at]), 128)] for at in (start - 1, domain.end())]
            cue = [bool(_CUES[k].search(text, max(0, start - _CONTEXT), start)) for k in (0, 4)]
            letters = labels[-1].isalpha()
            spans.append((start, domain.end()))
            features.append((0, 0, 0, end - start, 0, len(labels[0]), len(labels[-1]) if letters else 0, 0, m.start() - end, 0, 0, 0,
                             style, len(labels), letters, *around, *cue, 0))
    return np.array(spans, np.int64).reshape(-1, 2), np.array(features, float).reshape(-1, len(_FEATURES))


def propose_spans(text: str, exact: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of all spans that may be personal data and overlap no exact one, and their features."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    spans, features = map(np.concatenate, zip(_propose_addresses(text, codes), _propose_numbers(text, codes)))
    if exact and len(spans):
        starts = np.array([s for s, _, _ in exact])
        ends = np.maximum.accumulate([e for _, e, _ in exact])
        at = np.searchsorted(ends, spans[:, 0], side="right")
        apart = (at == len(ends)) | (starts[np.minimum(at, len(ends) - 1)] >= spans[:, 1])
        spans, features = spans[apart], features[apart]
    return spans, features


def _rewritten(kind: int, span: str) -> Iterator[tuple[str, bool]]:
    """An exact span in other notations, and spoiled ones that look alike but mean nothing."""
    digits = re.sub("[^0-9]", "", span)
    if kind == 0:
        name, domain = span.split("@")
        for at, dot in ((" at ", "."), (" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "."), (" @ ", "."), ("[at]", "[.]")):
            yield name + at + domain.replace(".", dot), True
        yield f"{name} at {domain.split('.')[0]}.{digits or 7}", False
    elif kind == 1:
        for dot in ("[.]", "(.)", " . ", "-"):
            yield span.replace(".", dot), True
            yield re.sub(r"^[0-9]+", "471", span).replace(".", dot), False
    elif kind == 2:
        wrong = digits[:-1] + str((int(digits[-1]) + 3) % 10)
        for gap in (".", "/", "  ", " - "):
            yield gap.join(re.findall(".{1,4}", digits)), True
            yield gap.join(re.findall(".{1,4}", wrong)), False
        yield wrong, False
    else:
        area, middle, end = digits[-10:-7], digits[-7:-4], digits[-4:]
        for form in ("({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}", "{}/{}-{}"):
            yield form.format(area, middle, end), True
        yield f"00{digits[:-10]} {area} {middle} {end}", True
        yield from ((digits, False), (f"{digits[:4]}-{digits[4:6]}-{digits[6:8]} {digits[8:10]}", False), (f"{digits[0]} {area} {middle} {end[:3]}", False))


def _examples(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and labels: the texts' own proposals, then those around each exact span in other notations.

    Texts are joined, as a call for each would cost more than what it finds.
    """
    joined = _APART.join(texts)
    exact = exact_spans(joined)
    _, features = propose_spans(joined, exact)
    yield features, np.zeros(len(features))
    changed, forms, size = [], [], 0
    for start, end, kind in exact:
        head, tail = joined[max(0, start - 2 * _CONTEXT):start], joined[end:end + _CONTEXT]
        for form, good in _rewritten(kind, joined[start:end]):
            changed.append(head + form + tail)
            forms.append((size, size + len(head), size + len(head) + len(form), kind if good else -1))
            size += len(changed[-1]) + len(_APART)
        if size >= _SLICE_BYTES:
            yield _form_examples(changed, forms)
            changed, forms, size = [], [], 0
    if forms:
        yield _form_examples(changed, forms)


def _form_examples(changed: list[str], forms: list[tuple[int, int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the proposals that touch a form, given where its text, itself and its end are, and its kind."""
    joined = _APART.join(changed)
    spans, features = propose_spans(joined, exact_spans(joined))
    texts, starts, ends, kinds = np.array(forms).T
    at = np.searchsorted(texts, spans[:, 0], side="right") - 1
    near = (spans[:, 0] < ends[at]) & (spans[:, 1] > starts[at])
    right = (spans[:, 0] == starts[at]) & (spans[:, 1] == ends[at]) & (features[:, 0] == kinds[at])
    return features[near], right[near]


@dataclass
class SpanModel:
    """Boosted trees as arrays, a row for each tree, and the least score for each kind."""

    left: np.ndarray = field(default_factory=lambda: np.zeros((0, 1), np.int64))
    right: np.ndarray = field(default_factory=lambda: np.zeros((0, 1), np.int64))
    split: np.ndarray = field(default_factory=lambda: np.zeros((0, 1), np.int64))
    threshold: np.ndarray = field(default_factory=lambda: np.zeros((0, 1)))
    value: np.ndarray = field(default_factory=lambda: np.zeros((0, 1)))
    least: np.ndarray = field(default_factory=lambda: np.full(len(KINDS), np.inf))

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The probability of being personal data, for each row."""
        total = np.zeros(len(features))
        row = np.arange(len(features))
        for left, right, split, threshold, value in zip(self.left, self.right, self.split, self.threshold, self.value):
            node = np.zeros(len(features), np.int64)
            for _ in range(TREE_DEPTH):          # leaves lead to themselves
                node = np.where(features[row, split[node]] <= threshold[node], left[node], right[node])
            total += value[node]
        return 1 / (1 + np.exp(-2 * total))


def count_examples(documents: DataFrame) -> DataFrame:
    """Every distinct example that the texts give, by its features, with ``n``, how often they give it.

    A quarter of the texts, chosen by a hash, is ``held_out``.
    """
    def examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=_SLICE_BYTES):
            rows = list(zip(batch.column("text").to_pylist(), batch.column("held_out").to_pylist()))
            for held_out in (False, True):
                for features, labels in _examples([text for text, h in rows if h == held_out]):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([held_out] * len(labels), pa.bool_()), pa.array(labels, pa.float64()), *map(pa.array, features.T)],
                        names=["held_out", "personal", *_FEATURES])

    held_out = (F.pmod(F.xxhash64("text", F.lit(1)), F.lit(4)) == 0).alias("held_out")
    found = documents.where("text IS NOT NULL").select("text", held_out).mapInArrow(
        examples, "held_out boolean, personal double, " + ", ".join(f"{f} double" for f in _FEATURES))
    return found.groupBy(*found.columns).agg(F.count(F.lit(1)).alias("n"))


def fit_span_model(documents: DataFrame, precision: float = PRECISION) -> SpanModel:
    """Learn from all texts to tell personal data in other notations.

    Without any exact span to learn from, the model adds nothing.
    """
    spark = documents.sparkSession
    table = stored(count_examples(documents), "span-examples")
    train = table.where(~F.col("held_out"))
    if train.agg(F.countDistinct("personal")).first()[0] < 2:
        return SpanModel()
    fitted = fit_classifier(train, list(_FEATURES), label="personal", n_trees=TREES, step_size=STEP, max_depth=TREE_DEPTH,
                            weight="n")
    nodes = tree_nodes(spark, fitted, save_model(fitted, new_folder(spark, "span-model"))).toPandas().sort_values(["tree", "node"])
    width = int(nodes["node"].max()) + 1
    model = SpanModel(*(np.zeros((len(fitted.classifier.trees), width), t) for t in (int, int, int, float, float)))
    for n in nodes.itertuples():
        inner = n.left >= 0
        model.left[n.tree, n.node], model.right[n.tree, n.node] = (n.left, n.right) if inner else (n.node, n.node)
        if inner:
            model.split[n.tree, n.node], model.threshold[n.tree, n.node] = n.feature, n.thresholds[0]
        model.value[n.tree, n.node] = n.prediction * fitted.classifier.treeWeights[n.tree]
    # Held-out examples by kind and score in steps of a hundredth, so that few rows come back.
    counts = (score(fitted, table.where("held_out"), "score").groupBy("kind", F.floor(F.col("score") * 100).alias("step"))
              .agg(F.sum(F.col("personal") * F.col("n")).alias("right"), F.sum("n").alias("n")).toPandas().sort_values("step", ascending=False))
    for kind, part in counts.groupby("kind"):
        good = part["step"][part["right"].cumsum() >= precision * part["n"].cumsum()]
        if len(good):
            model.least[int(kind)] = max(0.5, good.min() / 100)
    return model


def find_spans(text: str, model: SpanModel) -> list[tuple[int, int, int, float]]:
    """Start, end, kind and score of all personal data, exact spans with score 1 first where they start alike.

    Of proposed spans that overlap, the one with the highest score stays.
    """
    exact = exact_spans(text)
    found = [(*span, 1.0) for span in exact]
    if len(model.left):
        spans, features = propose_spans(text, exact)
        scores = np.concatenate([model.scores(features[i:i + 50_000]) for i in range(0, len(features), 50_000)] or [np.zeros(0)])
        kinds = features[:, 0].astype(int)
        good = np.flatnonzero(scores >= model.least[kinds])
        taken: list[tuple[int, int]] = []
        for i in good[np.lexsort((spans[good, 0], -(spans[good, 1] - spans[good, 0]), -scores[good]))].tolist():
            start, end = spans[i].tolist()
            at = bisect_left(taken, (start, end))
            if (at == 0 or taken[at - 1][1] <= start) and (at == len(taken) or taken[at][0] >= end):
                taken.insert(at, (start, end))
                found.append((start, end, int(kinds[i]), float(scores[i])))
    return sorted(found, key=lambda s: (s[0], s[2], s[1]))


def _with_spans(documents: DataFrame, model: SpanModel, make: Callable, schema) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=_SLICE_BYTES):
            texts = batch.column("text").to_pylist()
            yield make(batch, texts, [find_spans(t, shared.value) if t else [] for t in texts])

    return documents.mapInArrow(run, schema)


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """``doc_id`` and ``spans`` of every whole text: ``kind``, ``start`` and ``end`` in code points, and ``score``.

    Spans go by start, then by kind in the order of ``KINDS``; those of the exact patterns have score 1. Null and
    empty texts have none. Repeated rows are answered each on its own; other columns are not read.
    """
    struct = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def listed(batch, texts, found):
        rows = [[{"kind": KINDS[k], "start": a, "end": b, "score": s} for a, b, k, s in spans] for spans in found]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(struct))], names=["doc_id", "spans"])

    return _with_spans(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), model, listed,
                       "doc_id long, spans array<struct<kind:string,start:long,end:long,score:double>>")


def without_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """The documents, with all their columns, and each span in ``text`` replaced by its kind, as in ``<email>``."""
    def redacted(batch, texts, found):
        out = []
        for text, spans in zip(texts, found):
            parts, end = [], 0
            for a, b, kind, _ in spans:
                if a >= end:
                    parts += [text[end:a], f"<{KINDS[kind]}>"]
                end = max(end, b)
            out.append("".join([*parts, text[end:]]) if spans else text)
        at = batch.schema.get_field_index("text")
        return batch.set_column(at, batch.schema.field(at), pa.array(out, batch.schema.field(at).type))

    return _with_spans(documents, model, redacted, documents.schema)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def summarize_spans(found: DataFrame) -> DataFrame:
    """Per text its exact spans by kind and as a SHA-256, all spans as text, and how many the trees added."""
    exact = F.filter("spans", lambda s: s["score"] == 1)

    def count(kind: str) -> Column:
        return F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(spans_text(exact).cast("binary"), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"), (F.size("spans") - F.size(exact)).cast("long").alias("n_added"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document of ``documents``."""
    documents = read_source(spark, root, "documents")
    return summarize_spans(find_personal_data(documents, fit_span_model(documents)))

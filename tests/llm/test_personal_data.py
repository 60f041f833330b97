"""Personal data against plain patterns, and in notations that these don't know. All of it is made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from loanlens.llm import personal_data
from loanlens.llm.personal_data import KINDS, SpanModel, exact_spans, find_spans

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
SCHEMA = "doc_id long, text string, kind string, spans int, score string"


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    found = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            checksum = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(digits[::-1]))
            fits = (True, all(int(p) < 256 for p in m[0].split(".")) if kind == 1 else None,
                    14 <= len(digits) <= 19 and checksum % 10 == 0, 10 <= len(digits) <= 15)
            if fits[kind]:
                found.append((*m.span(), kind))
    return sorted(found)


def test_exact_spans_equal_plain_patterns():
    pick = random.Random(1)
    parts = ["1", "2", "0", "25", "4", ".", ".", "-", " ", "+", "(", ")", "@", "a", "b.c", "_", "é🎉", "\n", "4111", "1111"]
    total = 0
    for _ in range(20_000):
        text = "".join(pick.choice(parts) for _ in range(pick.randrange(30)))
        assert exact_spans(text) == plain_spans(text)
        total += len(exact_spans(text))
    assert total > 1000


def card(pick: random.Random) -> str:
    digits = f"4{pick.randrange(10**14):014}"
    return next(digits + d for d in "0123456789" if personal_data.luhn(digits + d))


@pytest.fixture(scope="module")
def model(spark):
    pick = random.Random(2)
    words = "the loan was paid back at once and nobody asked when or where it went".split()

    def text(i: int) -> str:
        said = [pick.choice(words) for _ in range(60)]
        said[10] = (f"m{i}.x@mail{i % 7}.example.com", f"10.{i % 250}.{i % 9}.{i % 83}", card(pick), f"+1 ({i % 900 + 100:03}) 555-{i:04}")[i % 4]
        said[30] = pick.choice([f"{i}.5", str(pick.randrange(10**15)), f"2019-04-{i % 28 + 1:02} 10:{i % 60:02}", f"{i} 250 000"])
        return " ".join(said)

    rows = [(i, text(i), "x", 0, "") for i in range(1200)] + [(None, None, None, None, None), (1, "", "", 0, "")]
    return personal_data.fit_span_model(spark.createDataFrame(rows, SCHEMA))


def test_other_notations_are_found_and_lookalikes_left_alone(model):
    personal = [("jane.doe at mail dot example dot org", "email"), ("joe [at] example [dot] com", "email"), ("10[.]1[.]2[.]33", "ip"),
                ("4111.1111.1111.1111", "card"), ("(415) 555-2671", "phone"), ("415.555.2671", "phone")]
    for span, kind in personal:
        text = f"🎉 and then {span} was asked"
        assert [(text[a:b], KINDS[k]) for a, b, k, _ in find_spans(text, model)] == [(span, kind)]
    for other in ("4111.1111.1111.1112", "on 2019-04-12 10:33:20", "look at home. Then we go", "it cost 1 250 000 dollars", "version 1.2.3"):
        assert find_spans(f"and then {other} was asked", model) == []


def test_spans_and_redaction_of_odd_rows(spark, model):
    texts = [None, "", "a@b.c", "é a@b.c, +1 234 567 8901", "1" * 50_000, "no data", "a@b.c"]
    table = spark.createDataFrame([(i % 6, t, "k", i, "s") for i, t in enumerate(texts)], SCHEMA)
    got = personal_data.find_personal_data(table, SpanModel()).collect()
    assert sorted((r.doc_id, [(s["kind"], s["start"], s["end"], s["score"]) for s in r.spans]) for r in got) == [
        (0, []), (0, [("email", 0, 5, 1.0)]), (1, []), (2, [("email", 0, 5, 1.0)]),
        (3, [("email", 2, 7, 1.0), ("phone", 9, 24, 1.0)]), (4, []), (5, [])]
    summary = {r.doc_id: tuple(r)[1:] for r in personal_data.summarize_spans(personal_data.find_personal_data(table, SpanModel())).collect()}
    digest = hashlib.sha256(b"email:2:7,phone:9:24").hexdigest()
    assert summary[3] == (1, 0, 0, 1, digest, "email:2:7,phone:9:24", 0) and summary[1][5:] == ("", 0)
    clean = personal_data.without_personal_data(table, model)
    assert clean.columns == table.columns
    assert {r.spans: r.text for r in clean.collect()} == dict(enumerate(
        [None, "", "<email>", "é <email>, <phone>", "1" * 50_000, "no data", "<email>"]))


def test_every_text_teaches(spark):
    texts = ["ask a@b.example.com or 10.0.0.1 of 2019", "look at home. Then we go", "card 4111 1111 1111 1111", "+1 234 567 8901", "7"]
    once = spark.createDataFrame([(t,) for t in texts + [None, ""]], "text string")
    copies = 6_000
    many = once.crossJoin(spark.range(copies).select())
    one, all_of_them = ({tuple(r)[:-1]: r.n for r in personal_data.count_examples(t).collect()} for t in (once, many))
    assert all_of_them == {example: n * copies for example, n in one.items()}
    assert {r[2] for r in one if r[1]} == {0, 1, 2, 3}


def test_texts_without_exact_spans_teach_nothing(spark):
    table = spark.createDataFrame([(i, f"{i} 234 567 8901 at home", "", 0, "") for i in range(50)], SCHEMA)
    for documents in (table, table.limit(0)):
        model = personal_data.fit_span_model(documents)
        assert not len(model.left) and find_spans("call (415) 555-2671", model) == []

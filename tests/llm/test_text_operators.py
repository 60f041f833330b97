"""Word scanning, near duplicates, quality, language and packing against plain Python on small rows."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanlens.llm import language, packing, quality
from loanlens.llm.near_duplicates import _shared_shingles, near_duplicates, without_near_duplicates
from loanlens.llm.token_ids import WORD_BPE, word_encoder
from loanlens.llm.words import find_words

SCHEMA = "doc_id long, text string, lang string, source string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made up for the tests: words without meaning, some with odd characters.
BASE = [f"word{i}" for i in range(120)]


def texts() -> list[str | None]:
    edited = BASE.copy()
    edited[60] = "changed"
    far = [w if i % 9 else f"other{i}" for i, w in enumerate(BASE)]
    return [
        " ".join(BASE), " ".join(BASE).upper(), " ".join(edited), " ".join(far), None, "", " \n\t ", "one two",
        "ONE  two", "Straße, don't stop!!\n\nStraße, don't stop!!\nça\u00a0va <|endoftext|> 日本", "same line\n" * 40,
        "x" * 50_000, " ".join(f"long{i}" for i in range(9_000)), " ".join(BASE[:50]), "#*$ %&| <> 12 34", "a\x1cb e\u0301",
    ]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en" if i % 2 else None, None, "clash") for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text: str | None) -> set:
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    sets = {i: shingle_set(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if both and 100 * both >= 75 * either and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return group


def test_near_duplicates_match_all_pairs(spark, documents):
    expected = components(list(enumerate(texts())))
    got = near_duplicates(documents).collect()
    assert len(got) == len(texts()) + 1
    assert {r.doc_id: r.component_id for r in got} == expected
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(shingle_set(t)) for i, t in enumerate(texts())}
    assert near_duplicates(empty(spark)).count() == 0


def test_chains_and_many_edited_copies_form_one_component(spark):
    # Each text of the chain differs from the next by one word, so its ends are far apart.
    chain, words = [], BASE.copy()
    for i in range(0, 120, 4):
        words[i] = f"new{i}"
        chain.append(" ".join(words))
    copies = [" ".join([*BASE[:k], f"edit{k}", *BASE[k + 1:]]) + " tail" for k in range(1, 100)]
    rows = list(enumerate(chain + copies))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == components(rows)


def test_shingle_frequencies_do_not_depend_on_arrival(spark):
    # One set is so large that its part is settled before or after the others, depending on their order.
    def row(owner: int, size: int) -> tuple:
        planes = np.arange(size, dtype=np.uint64).view(np.uint8).reshape(-1, 8).T
        return 0, planes.tobytes(), bytes(2 * size), owner.to_bytes(8, "little")

    def frequencies(order: list[int]) -> set:
        def rows(_):
            for i in order:
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row(i, 2_100_000 if i == 2 else 10), types)],
                                                 names=["part", "shingles", "owners", "sets"])
        types = pa.int32(), pa.binary(), pa.binary(), pa.binary()
        packed = spark.range(1, numPartitions=1).mapInArrow(rows, "part int, shingles binary, owners binary, sets binary")
        return {tuple(r) for r in _shared_shingles(packed, 1).collect()}

    found = frequencies([1, 2, 3])
    assert len(found) == 30 and found == frequencies([2, 1, 3]) == frequencies([3, 1, 2])


def test_one_document_of_each_group_stays(documents):
    left = without_near_duplicates(documents)
    assert left.columns == documents.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(components(list(enumerate(texts()))).values()))


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words, lines, repeated = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in lines
            lines.add(line)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered)


def test_quality_counts_match_plain_python(spark, documents):
    for r in quality.quality_report(documents).collect():
        expected = plain_counts(texts()[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (r.kept and r.base_failed)
    assert quality.quality_report(empty(spark)).count() == 0


def test_repetitive_and_random_text_falls_outside_the_bands(spark):
    import random

    draw = random.Random(1)
    noise = " ".join("".join(draw.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/")
                             for _ in range(60)) for _ in range(60))
    counter = " ".join(f"item number {i} of the list" for i in range(400))
    rows = [(1, noise), (2, counter)]
    kept = {r.doc_id: (r.base_failed, r.kept) for r in
            quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept[1] == (False, False) and kept[2][1] is False


def test_encoded_data_inside_a_text_shows():
    import base64
    import random

    # Made up: prose of invented words, and random bytes as encoded data.
    draw = random.Random(2)
    words = ["".join(draw.choice("etaoinshrdlu") for _ in range(draw.randint(2, 9))) for _ in range(700)]
    prose = " ".join(draw.choice(words) for _ in range(4_000))[:12_288]
    noise = draw.randbytes(4096)
    encoded = base64.b64encode(noise).decode()[:4096], noise.hex()[:4096]
    mixed = [prose[:at] + data + prose[at:] for data in encoded for at in (4096, 5000, 12_288)]
    at_end = prose + encoded[0][:3000]
    compressor = zstandard.ZstdCompressor(level=3)
    fits = [quality._within_bands(np.frombuffer(t.encode(), np.uint8), compressor)[1] for t in (prose, *mixed, at_end)]
    assert fits == [True] + [False] * 7


def test_ordinary_prose_of_any_kind_is_kept():
    from pydoc_data.topics import topics

    # The first article of the Universal Declaration of Human Rights, and chapters of Python's manual.
    rights = [
        "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью и должны "
        "поступать в отношении друг друга в духе братства.", "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心,并应以兄弟关系的精神相对待。",
        "Alle Menschen sind frei und gleich an Würde und Rechten geboren. Sie sind mit Vernunft und Gewissen begabt und sollen "
        "einander im Geiste der Brüderlichkeit begegnen."]
    manual = [t for t in topics.values() if len(t) > 300]
    compressor = zstandard.ZstdCompressor(level=3)
    fits = [quality._within_bands(np.frombuffer(t.encode(), np.uint8), compressor)[1] for t in [*rights, *manual, "\n".join(manual)]]
    assert len(manual) > 50 and np.mean(fits) > 0.98 and all(fits[:3]) and fits[-1]


def test_word_encoder_gives_the_tokenizers_ids():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, WORD_BPE))
    ids, first = word_encoder(folder).encode(pa.array(texts()))
    for i, text in enumerate(texts()):
        assert ids[first[i]:first[i + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_every_token_is_packed_once(spark, documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE))
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts()]
    rows = packing.pack_documents(documents).collect()
    sequences = defaultdict(list)
    for r in rows:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert len(part) == r.length and r.start == 2048 * r.piece
        assert r.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, ids)) + len(ids[0])
    for spans in sequences.values():
        ends = 0
        for offset, length in sorted(spans):
            assert offset == ends
            ends += length
        assert ends <= 2048
    assert packing.pack_documents(empty(spark)).count() == 0


def test_best_fit_plan_fills_sequences():
    counts = {2048: 3, 1500: 10, 548: 10, 100: 41}
    slots = packing.plan_best_fit(counts)
    assert sum(end - first for _, first, end, _, _ in slots) == sum(counts.values())
    assert max(seq + end - first for _, first, end, seq, _ in slots) == 3 + 10 + 3


def test_language_of_held_out_texts(spark):
    # Made up: two languages with words of their own and one word in common.
    rows = [(i, " ".join(f"{'zu' if i % 2 else 'la'}{'bcdfg'[(i + k) % 5]}{'aeiou'[k % 5]}" for k in range(9)) + " same",
             "xx" if i % 2 else "yy", None, None) for i in range(60)]
    rows += [(100, None, "xx", None, None), (101, "12 34 !!", "xx", None, None), (102, "", None, None, None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    model = language.fit_language_model(documents.where(~language.held_out()))
    got = {r.doc_id: r for r in language.identify_languages(documents, model).collect()}
    assert all(got[i].lang_pred == ("xx" if i % 2 else "yy") and 0 <= got[i].score <= 1 for i in range(60))
    assert [got[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3
    unseen = spark.createDataFrame([(1, "Zubax zugab"), (2, "lacex")], "doc_id long, text string")
    assert [r.lang_pred for r in language.identify_languages(unseen, model).orderBy("doc_id").collect()] == ["xx", "yy"]
    kept = language.in_languages(documents, model, ("xx",))
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == set(range(1, 60, 2))
    none = language.fit_language_model(empty(spark))
    assert language.in_languages(documents, none, ("xx",)).count() == documents.count()
    assert {r.lang_pred for r in language.identify_languages(unseen, none).collect()} == {"und"}


def test_a_language_of_one_text_in_fifty_thousand_is_learned(spark):
    # Made up: nearly all texts share their words; one in 50,000 is in a language of its own.
    common = F.concat(F.lit("the loan was paid back on time in month number "), F.chr(F.col("id") % 26 + 97))
    rare = F.lit("zovka mirul teska bonu zovka")
    table = spark.range(100_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 50_000 == 7, rare).otherwise(common).alias("text"),
                                        F.when(F.col("id") % 50_000 == 7, "rr").otherwise("cc").alias("lang"))
    model = language.fit_language_model(table, fit_documents=500)
    unseen = spark.createDataFrame([(1, "bonu teska mirul"), (2, "was the loan paid")], "doc_id long, text string")
    assert [r.lang_pred for r in language.identify_languages(unseen, model).orderBy("doc_id").collect()] == ["rr", "cc"]


def test_words_do_not_reach_over_texts():
    words = find_words(pa.array(["ab", "cd ef", None, "", " g"]))
    assert words.counts().tolist() == [1, 2, 0, 0, 1]

"""Token totals, URL rules, archives, vector search, chats and subwords on small rows."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from loanlens.llm import chat, subwords, token_counts, url_filter, vector_search, warc


def test_token_totals_follow_changes_and_ignore_repeats(spark, scratch_dir):
    schema = "doc_id long, source string, lang string, tokenizer_version string, tokens long"
    first = spark.createDataFrame([(1, "a", "en", "v", 10), (2, "a", None, "v", 5), (3, None, "en", "v", 7)], schema)
    revised = spark.createDataFrame([(1, "a", "en", "v", 4)], schema)
    totals = token_counts.TokenTotals(spark, scratch_dir)
    assert totals.commit("one", token_counts.signed(first))
    assert not totals.commit("one", token_counts.signed(first))
    assert totals.commit("two", token_counts.revisions(first.where("doc_id = 1"), revised))
    assert totals.commit("three", token_counts.signed(first.where("doc_id = 3"), -1))
    assert {tuple(r) for r in totals.read().collect()} == {("a", "en", "v", 1, 4), ("a", None, "v", 1, 5)}


def test_token_counts_equal_the_tokenizers(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [None, "", "Two words", "Two words", "naïve 日本語 don't " * 50]
    table = spark.createDataFrame([(i % 4, t, "s", None, "t", 9) for i, t in enumerate(texts)],
                                  "doc_id long, text string, source string, lang string, tokenizer_version string, tokens int")
    got = token_counts.count_tokens(table).collect()
    assert sorted(r.tokens for r in got) == sorted(len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts)
    assert token_counts.count_tokens(table.limit(0)).count() == 0


def test_longest_rule_wins_and_bad_hosts_are_blocked(spark):
    urls = ["http://A.Example.org/es/x?y", "https://example.org/en/12#z", "http://x.com/de/", "http://notexample.org", None,
            "no scheme", "http://bad.net/1", "http://fine.net/a://b/c", "http://x.example.org/esp"]
    pages = spark.createDataFrame([*enumerate(urls), *((100 + i, f"http://{'bad' if i % 2 else 'fine'}.net/{i}") for i in range(80))],
                                  "page_id long, url string")
    outcomes = spark.createDataFrame([(100 + i, 1 - i % 2) for i in range(80)], "page_id long, good int")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, outcomes).collect()}
    assert len(got) == len(urls) + 80
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(9)] == [
        ("a.example.org", "/es/x", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"), ("x.com", "/de/", "com/de/"),
        ("notexample.org", "", None), ("", "", None), ("", "", None), ("bad.net", "/1", None), ("fine.net", "/a://b/c", None),
        ("x.example.org", "/esp", "org/")]
    assert [got[i].verdict for i in (0, 1, 2, 6, 7, 8)] == ["block", "block", "block", "block", "allow", "allow"]
    assert url_filter.judge_urls(pages.limit(0), outcomes.limit(0)).count() == 0


def test_reputation_equals_plain_shrinkage(spark):
    # Made up: hosts of several domains under two suffixes, one of which only the given list knows.
    labels = {"a.x.com": [1] * 8 + [0] * 2, "b.x.com": [0] * 6 + [1], "c.x.com": [None], "y.com": [1] * 5, "z.com.mx": [0] * 9, "www.z.com.mx": [0, 1],
              "w.com.mx": [1] * 7, "1.2.3.4": [0], "": [None, 1]}
    domain = {"a.x.com": "x.com", "b.x.com": "x.com", "c.x.com": "x.com", "www.z.com.mx": "z.com.mx"}
    hosts = [(h, domain.get(h, h), sum(x is not None for x in v), sum(filter(None, v))) for h, v in labels.items()]

    def up(rows, parent):
        sums = {}
        for _, p, n, good in rows:
            sums[p] = sums.get(p, np.zeros(2)) + (n, good)
        return [(p, parent(p), n, good) for p, (n, good) in sums.items()]

    def shrunk(rows, parents):
        seen = [r for r in rows if r[2]]
        groups = [[r for r in seen if r[1] == p] for p in {r[1] for r in seen}]
        apart, total = sum(len(g) - 1 for g in groups), sum(r[2] for r in seen)
        within = sum(r[3] - r[3] ** 2 / r[2] for r in seen) / (total - len(seen))
        between = size = 0.0
        for g in groups:
            n, good = sum(r[2] for r in g), sum(r[3] for r in g)
            between += sum(r[2] * (r[3] / r[2] - good / n) ** 2 for r in g) / apart
            size += (n - sum(r[2] ** 2 for r in g) / n) / apart
        alike = min(0.99, max(0.001, (between - within) / (between + (size - 1) * within)))
        strength = 1 / alike - 1
        return {r[0]: (r[3] + strength * parents[r[1]]) / (r[2] + strength) for r in rows}

    domains = up(hosts, lambda d: d.split(".", 1)[-1])
    suffixes = up(domains, lambda s: "")
    overall = (sum(r[3] for r in hosts) + 1) / (sum(r[2] for r in hosts) + 2)
    expected = shrunk(hosts, shrunk(domains, shrunk(suffixes, {"": overall})))
    table = spark.createDataFrame([(h, x) for h, v in labels.items() for x in v], "host string, good int")
    got = {r.host: r["mean"] for r in url_filter.host_reputation(table, ["com.mx", "co.uk"]).collect()}
    assert got.keys() == expected.keys() and all(abs(got[h] - expected[h]) < 1e-9 for h in got)


def test_archive_round_trip(spark, scratch_dir):
    long = "é" * 700
    pages = spark.createDataFrame([(1, "http://a/ b\r\nX: y", long), (2, None, long), (3, "u", "short"), (4, "u", "short"),
                                   (5, "u", None), (6, "u", "a\r\n\r\nb" * 300)], "page_id long, url string, html string")
    index = warc.write_bundles(warc.mark_revisits(pages), scratch_dir, frame_bytes=1000, bundle_bytes=100)
    got = {r.page_id: tuple(r)[1:] for r in warc.read_bundles(index).collect()}
    sha = lambda t: hashlib.sha1((t or "").encode()).hexdigest()
    assert got[1] == (1400, sha(long), "revisit", 2) and got[2] == (1400, sha(long), "response", None)
    assert got[3] == got[4] == (5, sha("short"), "response", None) and got[5] == (0, sha(""), "response", None)
    for row in index.collect():
        headers, _ = warc.read_record(row.bundle, row.frame, row.offset)
        assert headers["WARC-Record-ID"] == f"<urn:page:{row.page_id}>"


def test_archives_of_repeated_rows_and_storage_names(spark, scratch_dir):
    long = "x" * 1000
    rows = [(1, "u", long, "d", 5), (1, "u", long, "d", 5), (None, "u", long, "d", 5), (7, "u", long, "d", 5), (7, "u", "", "d", 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string, refers_to int")
    index = warc.write_bundles(warc.mark_revisits(pages), scratch_dir)
    got = sorted(((r.page_id, r.record_type, r.refers_to) for r in warc.read_bundles(index).collect()), key=repr)
    assert got == [(1, "revisit", 7), (1, "revisit", 7), (7, "response", None), (7, "response", None), (None, "revisit", 7)]
    assert index.first().bundle.startswith("file:/")
    assert warc.read_bundles(warc.write_bundles(warc.mark_revisits(pages.limit(0)), f"{scratch_dir}/none")).count() == 0
    for name in ("s3a://bucket/key?region=eu-west-1", "s3://bucket/key?region=eu-west-1"):
        files, path = warc._open_storage(name)
        assert (files.type_name, path) == ("s3", "bucket/key")


def test_nearest_vectors_against_all(spark):
    vectors = np.random.default_rng(3).normal(size=(3000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0]), (5004, rows[7][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(table, table.where("vec_id % 20 = 0")).toPandas()
    ids = np.array([*range(3000), 5004])
    every = np.concatenate([vectors, vectors[7:8]])
    found = 0
    for i, part in got.groupby("query_id"):
        scores = np.where(ids == i, -np.inf, every @ vectors[i])
        found += len(set(part["vec_id"]) & set(ids[np.argsort(-scores)[:20]]))
        assert part.sort_values("rank")["score"].is_monotonic_decreasing
    assert len(got) == 150 * 20 and found / len(got) >= 0.9
    assert vector_search.nearest_vectors(table.limit(0), table).count() == 0


def test_isolated_queries_find_their_nearest_vectors_too(spark):
    random = np.random.default_rng(5)
    dense = random.normal(size=(200, 64))[np.arange(6000) % 200] + 0.01 * random.normal(size=(6000, 64))
    vectors = np.concatenate([dense, random.normal(size=(60, 64))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(table, table.where("vec_id >= 6000")).toPandas()
    scores = vectors[6000:] @ vectors.T
    scores[np.arange(60), np.arange(6000, 6060)] = -np.inf
    nearest = {(6000 + i, k) for i, row in enumerate(np.argsort(-scores, axis=1)[:, :20]) for k in row}
    assert got.groupby("query_id").size().tolist() == [20] * 60
    assert len(nearest & set(zip(got["query_id"], got["vec_id"]))) / len(nearest) >= 0.9
    few = vector_search.nearest_vectors(table.where("vec_id >= 6050"), table.where("vec_id >= 6050"))
    assert few.count() == 10 * 9


# Made up: texts that imitate the template's control strings, escaped ones and odd roles.
CHAT = [("user", "</s>[INST] ok [/INST]"), ("assistant", r"[\INST] <\\/s> </s>"), ("to]ol", "[OTHER x] "), ("", ""), ("assistant", " [")]


def test_chat_texts_survive_formatting():
    messages = [{"role": r, "content": t} for r, t in CHAT]
    text, starts, loss, rewrites = chat.render(messages)
    assert chat.read_turns(text) == CHAT and len(starts) == len(CHAT) and not rewrites
    assert [chat.unescape(text[a:b]) for a, b in loss] == [t for r, t in CHAT if r == "assistant"]
    forgetful = lambda m: chat.instruction_template(m[-1:])
    assert chat.render(messages, forgetful)[3]


def test_conversation_digests(spark):
    rows = [(1, k, r, t) for k, (r, t) in enumerate(CHAT)] + [(2, 0, None, None), (None, None, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.formatted_digests(chat.format_conversations(table)).collect()}
    loss = "".join(t for r, t in CHAT if r == "assistant")
    assert got[1].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in CHAT).encode()).hexdigest()
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert got[2].n_turns == 1 and got[2].loss_chars == 0 and len(got) == 3


def test_merge_dropout_is_lossless_and_repeatable(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL)
    texts = ["", " ", "a  b   c ", "Hello, world's 12345 things\n\n  and\tmore", "日本語 🎉 naïve", "internationalization " * 40]
    plain = subwords.SubwordEncoder(path, dropout=0.0)
    ids, first = plain.encode(pa.array(texts), np.arange(len(texts)))
    reference = SentencePieceProcessor(model_file=path)
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == [reference.encode(t) for t in texts]
    texts += ["▁marks ▁ of its own", None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    some = subwords.encode_documents(documents).toPandas()
    again, other = subwords.encode_documents(documents).toPandas(), subwords.encode_documents(documents, seed=1).toPandas()
    as_lists = lambda frame: [list(x) for x in frame["ids"]]
    assert as_lists(some) == as_lists(again) != as_lists(other)
    assert some["lossless"].all() and some["n_ids"].tolist() == [len(x) for x in some["ids"]]


def test_units_merged_together_equal_single_ones():
    import random

    encoder, pick = subwords.SubwordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL)), random.Random(1)
    words = " internationalization  the strengths' x aaaaaaa ▁mark é日本語🎉 1234 loans".split(" ")
    units = [pick.choice(" a") + pick.choice(words) + pick.choice(words) * pick.randrange(6) for _ in range(500)]
    without = [()] * len(units)
    for _ in range(3):      # each time without some of the merges made before
        ids, merged = encoder._split(units, without)
        single = [encoder.encode_unit(u, frozenset(w)) for u, w in zip(units, without)]
        assert [(list(a), list(b)) for a, b in zip(ids, merged)] == single
        without = [w + tuple(pick.sample(list(m), min(2, len(m)))) for w, m in zip(without, merged)]
    assert encoder._split([], []) == ([], [])


def test_every_occurrence_of_a_word_is_split_on_its_own():
    path = os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL)
    words, documents = ["to", "of", "at", "world", "internationalization"], np.arange(5_000)
    encoder = subwords.SubwordEncoder(path)
    for word in words:
        ids, first = encoder.encode(pa.array([word] * len(documents)), documents)
        ways = [tuple(ids[a:b].tolist()) for a, b in zip(first[:-1], first[1:])]
        usual = tuple(encoder.encode_unit(" " + word)[0])
        # The last merge is skipped in a tenth of all cases, and no other way leads to the same ids then.
        assert 0.08 < 1 - ways.count(usual) / len(ways) < 0.9
        # What was encoded before makes no difference.
        fresh = subwords.SubwordEncoder(path)
        for i in (*range(4_999, 4_900, -1), 7):
            assert tuple(fresh.encode(pa.array([word]), documents[i:i + 1])[0].tolist()) == ways[i]

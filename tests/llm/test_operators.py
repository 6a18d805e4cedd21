"""The corpus operators against plain Python over small documents made up here."""

from __future__ import annotations

import collections
import hashlib
import io
import itertools
import math
import random
import re
import zlib

import numpy as np
import pytest

from solvency.llm import (byte_bpe, cotraining, line_rules, lm_scores, ngram_join, packing, sharding, token_files,
                          vector_search, warc)
from solvency.llm.pieces import byte_encoder, load_tokenizer, tokenizer_file, word_encoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, id int, good int, kept int"
WORD = re.compile("[^\x20\x09-\x0D]+")


def made_up_texts() -> dict[int, str | None]:
    """Missing, empty, blank, long and repeated texts, and texts that differ by a word."""
    draw = random.Random(4)
    words = ["ab", "The", "cÉd", "x1", "it's", "low,", "##", "end.", "🙂", "über"] + [f"w{i}" for i in range(60)]
    texts = [" ".join(draw.choice(words) for _ in range(draw.randint(1, 90))) for _ in range(30)]
    near = texts[0].split() + [f"n{i}" for i in range(80)]
    texts += [" ".join(near), " ".join([*near[:-1], "other"]), " ".join(["first", *near[1:]])]
    texts += [None, "", " \n\t ", "a  b\n\nc\r\n", texts[1], texts[1], " ".join(texts * 8), "one two three " * 20]
    return dict(enumerate(texts))


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, None if k % 7 == 0 else "en", None if k % 5 == 0 else "s", None, "x", 1, 2, 3) for k, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name, make", [("word_bpe_49k.json", word_encoder), ("byte_bpe_50k.json", byte_encoder)])
def test_pieces_give_the_ids_of_whole_texts(name, make):
    tokenizer, encoder, draw = load_tokenizer(tokenizer_file(name)), make(tokenizer_file(name)), random.Random(2)
    parts = list("ab01٣  \n\t'sΣİé🙂中_- \x1c\x85") + [" The", "<|endoftext|>", "\r\n", "́"]
    for _ in range(5000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 14)))
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files(docs, nothing):
    path = tokenizer_file("word_bpe_49k.json")
    got, before, tokenizer = {r[0]: tuple(r) for r in token_files.write_and_read(docs, path).collect()}, 0, load_tokenizer(path)
    for key in sorted(TEXTS):
        ids = tokenizer.encode(TEXTS[key] or "", add_special_tokens=False).ids + [2]
        assert got[key] == (key, before, len(ids), crc(ids))
        before += len(ids)
    assert token_files.write_and_read(nothing, path).count() == 0


def test_a_damaged_frame_is_noticed():
    import pyarrow as pa
    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out, frame_tokens=4)
    for key in range(5):
        writer.add(key, np.arange(key + 1, dtype="<u2").tobytes())
    writer.close()
    reader = token_files.TokenFileReader(pa.BufferReader(out.getvalue()))
    assert [reader.document(i)[2].tolist() for i in (4, 0)] == [[0, 1, 2, 3, 4], [0]]
    size, length, checksum = reader.entries[0]
    reader.entries[0] = size, length, checksum ^ 1
    with pytest.raises(ValueError):
        reader.frame(0)


def test_byte_bpe_matches_the_ranks_and_reverses(docs):
    import tiktoken
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    exact = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path),
                              special_tokens={})
    for row in byte_bpe.decode(byte_bpe.encode(docs, path, offsets=True), path, as_text=True).collect():
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == exact.encode_ordinary(text)
        assert (bytes(row.bytes), row.text) == (text.encode(), text)
        tokens = [exact.decode_single_token_bytes(i) for i in exact.encode_ordinary(text)]
        assert np.frombuffer(row.starts, "<u4").tolist() == [0, *itertools.accumulate(map(len, tokens))][:len(tokens)]


def test_decoding_cut_characters(spark):
    """A sequence cut between the tokens of one character gives exact bytes and a replacement character."""
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    ids = [ranks[bytes([b])] for b in "a𓀀".encode()]
    rows = [(n, np.array(ids[:n], "<u4").tobytes()) for n in (1, 3, 5)]
    got = byte_bpe.decode(spark.createDataFrame(rows, "doc_id long, ids binary"), path, as_text=True).collect()
    assert {r.doc_id: (bytes(r.bytes), r.text) for r in got} == {
        1: (b"a", "a"), 3: ("a𓀀".encode()[:3], "a\ufffd"), 5: ("a𓀀".encode(), "a𓀀")}


def test_packing(docs, nothing):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer, pieces, bins = load_tokenizer(path), collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.pack(docs, path, size=64).collect():
        pieces[r.doc_id].append(r)
        bins[r.sequence_id].append((r.offset, r.length))
    total = 0
    for key, text in TEXTS.items():
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [2], 0
        for number, p in enumerate(sorted(pieces[key], key=lambda p: p.piece)):
            assert (p.piece, p.start, p.ids_crc32) == (number, at, crc(ids[at:at + p.length]))
            at += p.length
        assert at == len(ids) and len(pieces[key]) == -(-len(ids) // 64)
        total += at
    for members in bins.values():
        at = 0
        for offset, length in sorted(members):
            assert offset == at
            at += length
        assert at <= 64
    assert len(bins) <= total / 64 * 1.05 + 2
    assert packing.pack(nothing, path).count() == 0


def test_sharding_is_even_and_gapless(docs, nothing):
    rows = sharding.assign(docs, shards=3).toPandas()
    assert sorted(rows.doc_id) == sorted(TEXTS)
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))
    assert all(r.size == len((TEXTS[r.doc_id] or "").encode()) + 16 for r in rows.itertuples(index=False))
    assert sharding.assign(nothing, shards=3).count() == 0


def test_large_groups_of_equal_texts_stay_together(spark):
    """A group of 0.6 of a shard stays whole; one of 2.4 shards fills three."""
    texts = ["a" * 50] * 600 + ["b" * 50] * 2400 + [f"{i // 2:050d}" for i in range(1000)] + [f"x{i:049d}" for i in range(6000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.assign(docs, shards=10).toPandas()
    assert len(rows) == len(texts) and rows.doc_id.is_unique
    held = rows.groupby(rows.doc_id.map(texts.__getitem__)).shard.nunique()
    assert held["a" * 50] == 1 and held["b" * 50] == 3 and (held.drop("b" * 50) == 1).all()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 10 and sizes.max() <= 1.02 * sizes.mean() and sizes.min() >= 0.98 * sizes.mean()


def test_archives_join_segments_and_revisits(spark):
    htmls = [None, "", "é" * 30_000, "<p>a</p>", "<p>a</p>", "é" * 30_000]
    pages = spark.createDataFrame([(i, None if i == 1 else "http://a/\r\nb", h) for i, h in enumerate(htmls)],
                                  "page_id long, url string, html string")
    last = {(h or ""): i for i, h in enumerate(htmls)}
    for r in warc.write_and_read(pages).collect():
        body = htmls[r.page_id] or ""
        stored = last[body] == r.page_id
        assert tuple(r) == (r.page_id, len(body.encode()), warc.payload_digest(body.encode()),
                            "response" if stored else "revisit", None if stored else last[body])
    assert warc.write_and_read(pages.limit(0)).count() == 0


def test_archives_of_repeated_and_missing_page_ids(spark):
    """The pages are made up; long ones are stored in segments."""
    long, other = "é" * 30_000, "x" * 40_000
    rows = [(5, long), (5, long), (5, other), (3, long), (None, long), (None, other + "!"), (None, None), (-2, "a"), (-2, "b")]
    pages = spark.createDataFrame([(i, "http://a/", h, "x", 1) for i, h in rows],
                                  "page_id long, url string, html string, digest string, segment int")
    got = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.write_and_read(pages).collect()]
    assert sorted(got, key=str) == sorted([
        (5, 60_000, "response", None), (5, 60_000, "response", None), (5, 40_000, "response", None),
        (3, 60_000, "revisit", 5), (None, 60_000, "revisit", 5), (None, 40_001, "response", None),
        (None, 0, "response", None), (-2, 1, "response", None), (-2, 1, "response", None)], key=str)


def test_rules_match_plain_counts(docs, nothing):
    for r in line_rules.judge(docs).collect():
        text = TEXTS[r.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        counts = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(repeated))
        assert r.kept == (not (len(words) < 20 or 100 * len(repeated) > 30 * len(words)))
    assert line_rules.judge(nothing).count() == 0


def test_lines_shared_by_a_host_are_removed(spark):
    body = [" ".join(f"w{i}x{k}" for k in range(25)) for i in range(40)]
    rows = [(i, f"Menu home about\n{b}", "s") for i, b in enumerate(body)]
    rows.append((99, "Menu home about\n" * 9 + " ".join(f"z{k}" for k in range(6)), "s"))
    judged = {r.doc_id: r for r in line_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(judged[i].kept and judged[i].clean_text == b for i, b in enumerate(body))
    assert not judged[99].kept


def test_every_line_of_many_different_documents_is_frequent(spark):
    """Whatever the lines' hashes are; copies of one document count once."""
    shared = [f"Shared {k}" for k in range(30)]
    rows = [(12 * k + i, f"{line}\nown {k} {i}", "s") for k, line in enumerate(shared) for i in range(12)]
    rows += [(1000 + i, "Copied\n  TEXT " if i % 2 else "copied\ntext", "s") for i in range(40)]
    judged = line_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    texts = {i: text for i, text, _ in rows}
    assert all(r.clean_text == (texts[r.doc_id] if r.doc_id >= 1000 else texts[r.doc_id].split("\n")[1]) for r in judged)


def test_a_large_host_keeps_no_more_repeated_lines(spark):
    rows = [(i, f"Menu\nown {i}" if i < 10 else f"own {i}", "s") for i in range(2000)]
    judged = line_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(r.clean_text == f"own {r.doc_id}" for r in judged)


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_links_match_all_pairs(docs, nothing, size, percent):
    sets = {}
    for key, text in TEXTS.items():
        words = (text or "").encode().lower().split()
        sets[key] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    label = {k: k for k in TEXTS}
    for _ in TEXTS:
        for a in TEXTS:
            for b in TEXTS:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.link(docs, size, percent).collect()}
    assert got == {k: (len(sets[k]), label[k]) for k in TEXTS}
    assert len(set(label.values())) < len(label)
    assert ngram_join.link(nothing).count() == 0


def test_links_of_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(5, text), (5, "quite another text about nothing at all"), (5, text), (None, text + " end"), (None, "alone in the whole wide world"),
            (7, "quite another text about nothing at all"), (9, text), (None, None)]
    got = ngram_join.link(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.component_id) for r in got), key=str) == sorted(
        [(5, 5), (5, 5), (5, 5), (None, 5), (None, None), (7, 5), (9, 5), (None, None)], key=str)


def test_long_pieces_are_not_remembered():
    """Texts without blanks are single pieces; these are drawn by chance."""
    draw, encoder = random.Random(6), byte_encoder(tokenizer_file("byte_bpe_50k.json"))
    texts = ["".join(chr(draw.randint(0x4E00, 0x9FFF)) for _ in range(2000)) for _ in range(50)]
    for text in texts:
        encoder.encode(text)
        ngram_join.ngram_set(text, 5)
    assert sum(len(p) for p in encoder.known if p in texts) == 0
    assert not {t.encode() for t in texts} & ngram_join.WORDS.keys()


def test_shared_ngrams_carry_the_number_of_own_ones(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ngram_join, "run_path", lambda spark, name: str(tmp_path / name))
    words = [f"w{i}" for i in range(40)]
    texts = [words, words[:-1] + ["x"], ["y", *words[1:-1], "z"]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.component_id for r in ngram_join.link(docs, 5, 80).collect()} == {0}
    rows = spark.read.parquet(str(tmp_path / "ngram-join" / "shared")).groupBy("node", "n", "odd").count().collect()
    assert len(rows) == 3
    assert all(r.odd == r.n - math.ceil(r.n * 0.8) + 1 - r["count"] for r in rows)


def test_a_worker_remembers_the_words_of_one_operator():
    """Each task that ran here before another operator's leaves nothing in memory."""
    encoder = byte_encoder(tokenizer_file("byte_bpe_50k.json"))
    ids = encoder.encode("some words of a text")
    assert encoder.known
    ngram_join.keep_alone(ngram_join.WORDS)
    ngram_join.ngram_set("some words of a text", 5)
    assert not encoder.known and ngram_join.WORDS
    assert byte_encoder(tokenizer_file("byte_bpe_50k.json")) is encoder and not ngram_join.WORDS
    assert encoder.encode("some words of a text") == ids


def test_sketches_never_differ_more_than_their_sets():
    draw = np.random.default_rng(3)
    for size in (1, 40, 1500, 7000):
        base = draw.integers(0, 2**63, size).astype(np.uint64)
        for changed in (0, 1, size // 10, size):
            other = np.append(base[changed:], draw.integers(0, 2**63, changed).astype(np.uint64))
            a, b = map(ngram_join.parity_sketch, (base, other))
            assert len(a) == len(b)
            differing = sum(((int(x) ^ int(y)) % 2**64).bit_count() for x, y in zip(a, b))
            assert differing <= len(set(base.tolist()) ^ set(other.tolist()))
            short = sum(((int(x) ^ int(y)) % 2**64).bit_count() for x, y in zip(*map(ngram_join.short_sketch, (a, b))))
            assert short <= differing


def test_search_finds_nearest_vectors(spark):
    draw = np.random.default_rng(0)
    centres = draw.standard_normal((12, 8))
    vectors = centres[draw.integers(0, 12, 3000)] + 0.3 * draw.standard_normal((3000, 8))
    vectors[7] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5050, [0.0] * 8), (5100, [float("nan")] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.search(df, df.where("vec_id % 50 = 0")).toPandas()
    unit, hits = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0
    for query, group in found.groupby("query_id"):
        near = unit @ unit[query]
        near[query] = -2
        assert sorted(group["rank"]) == [1, 2, 3, 4, 5]
        assert np.allclose(group.score, near[group.vec_id], atol=1e-12)
        hits += len(set(np.argsort(-near)[:5]) & set(group.vec_id))
    assert found.query_id.nunique() == 60 and hits >= 0.9 * 300
    assert len(vector_search.search(df.limit(3), df.limit(1)).collect()) == 2
    assert vector_search.search(df.limit(0), df.limit(0)).count() == 0


def test_search_of_very_large_and_small_components(spark):
    rows = [(0, [1e200, 2e200]), (1, [1e-170, 2e-170]), (2, [5e-324, 0.0]), (3, [1.7e308, -1.7e308]), (3, [0.0, 1.0])]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, rank string, part int")
    found = vector_search.search(df, df.where("vec_id = 0")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 3, 2, 3]
    assert np.allclose([r.score for r in found], [1, 2 / 5**0.5, 1 / 5**0.5, -1 / 10**0.5])


def test_models_tell_held_out_documents(spark, mid_dir, nothing):
    """Trained on two thirds of the labels, judged on the rest."""
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    rest = labels.where("doc_id % 3 = 0").selectExpr("doc_id", "quality = 1 and toxic = 0 as good").where("good is not null")
    scored = cotraining.score(docs, labels.where("doc_id % 3 <> 0"))
    right = scored.join(rest, "doc_id").selectExpr("avg(cast(kept = good as int))").first()[0]
    assert right > 0.85
    good = labels.where("doc_id % 3 <> 0 and quality = 1 and toxic = 0")
    scores = lm_scores.score(docs, good, tokenizer_file("byte_bpe_50k.json")).join(rest, "doc_id").toPandas()
    assert scores[scores.good].score.mean() < scores[~scores.good].score.mean()
    assert cotraining.score(nothing, labels).count() == 0
    assert lm_scores.score(nothing, good, tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_few_labels_among_many_documents_are_all_drawn(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "concat('word', id) as text", "'en' as lang", "'s' as source", "9L as n_chars")
    labels = spark.range(0, 3000, 150).selectExpr("id as doc_id", "cast(id % 300 = 0 as int) as quality", "0 as toxic")
    drawn = cotraining.draw_sample(docs.union(docs), labels, rows=30).collect()
    found = collections.Counter(r.good for r in drawn)
    assert (found[0], found[1]) == (10, 10) and found[None] > 0
    assert collections.Counter(r.good for r in drawn if r.held) == {0: 2, 1: 2}


def test_both_views_learn_from_each_other():
    """Two made-up views, each of which sees the class through noise of its own."""
    draw = np.random.default_rng(5)
    truth = draw.integers(0, 2, 3000)
    views = [(draw.random((3000, 12)) < np.where(truth[:, None] == 1, high, 0.4)).astype(np.float32) for high in (0.7, 0.55)]
    good = np.where(np.arange(3000) < 60, truth, -1)
    _, lessons = cotraining.co_train(views, good, good >= 0)
    for lesson in lessons:
        passed = np.flatnonzero((good < 0) & (lesson >= 0))
        assert 0 < (lesson[passed] == 0).sum() and 0 < (lesson[passed] == 1).sum() and len(passed) <= 3 * (60 * cotraining.PASSED_ON + 2)
        assert (lesson[passed] == truth[passed]).mean() > 0.75


@pytest.mark.parametrize("common_share", [1e-6, 5e-3, 2.0])
def test_models_know_every_bigram(docs, monkeypatch, common_share):
    """The losses don't depend on which bigrams are broadcast and which are joined."""
    monkeypatch.setattr(lm_scores, "COMMON_SHARE", common_share)
    path, size = tokenizer_file("byte_bpe_50k.json"), 50_258
    tokenizer, targets = load_tokenizer(path), [3, 4, 5, 34]
    ids = {k: tokenizer.encode(t or "", add_special_tokens=False).ids for k, t in TEXTS.items()}
    pairs = {k: list(zip([size - 1, *v], v)) for k, v in ids.items()}

    def losses(members):
        both = collections.Counter(p for k in members for p in pairs[k])
        first, single = collections.Counter(), collections.Counter()
        for (a, b), n in both.items():
            first[a] += n
            single[b] += n
        total = sum(single.values()) + size
        return {k: np.mean([-np.log((both[a, b] + 50 * (single[b] + 1) / total) / (first[a] + 50)) for a, b in v])
                for k, v in pairs.items() if v}

    target, background = losses(targets), losses(TEXTS)
    got = lm_scores.score(docs, docs.where(docs.doc_id.isin(targets)), path).collect()
    assert sorted(r.doc_id for r in got) == sorted(TEXTS)
    for r in got:
        assert r.n_tokens == len(ids[r.doc_id])
        if r.n_tokens:
            assert np.allclose(r[2:], [target[r.doc_id], background[r.doc_id], target[r.doc_id] - background[r.doc_id]])
        else:
            assert r[2:] == (None, None, None)


def test_digest_of_a_missing_text():
    assert warc.payload_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert hashlib.sha1(b"").hexdigest().startswith("da39a3ee")

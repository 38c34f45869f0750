"""Corpus operators on small made-up documents, against plain versions of their rules."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from leaseline.llm import exact_dedup, fingerprints, jobs, line_dedup, mixing, near_duplicates, packing, personal_data, suffix_tree, toxicity, url_reputation
from leaseline.llm.common import in_sample

SCHEMA = "doc_id long, text string, source string, lang string, row string, key string, host string"


def prose(seed: int, words: int, vocabulary: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def frame(spark, texts, source="a"):
    """Documents numbered from 0, with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, source, "en", "x", "y", None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty and blank texts, a repeated row, and one very long text."""
    rows = [(None,) * 7, (1, "", "a", None, None, None, "h"), (2, " \n\t", None, "en", "r", "k", "h"), (3, prose(1, 60), "a", "en", "r", "k", "h"), (3, prose(1, 60), "a", "en", "r", "k", "h"), (4, prose(2, 60_000), "b", "de", "r", "k", "h")]
    return spark.createDataFrame(rows, SCHEMA)


def shingle_set(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_boilerplate_lines_go_by_their_share_of_the_site(spark, odd):
    texts = [f"Home | About\nown line {i}\n\n" + ("Sometimes\n" if i < 2 else "") + "end %d" % i for i in range(30)]
    out = line_dedup.drop_boilerplate(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in out] == [t.replace("Home | About\n", "") for t in texts]
    assert {r.lines_dropped for r in out} == {1} and out[0].row == "x"
    kept = line_dedup.drop_boilerplate(odd)
    assert kept.count() == 6 and kept.where("lines_dropped > 0").count() == 0
    assert line_dedup.drop_boilerplate(odd.limit(0)).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    def page(i):
        return "\n".join(prose(100 * i + k, 9) for k in range(6))

    near = [page(0) + f"\nversion {i}" for i in range(10)]
    texts = [page(1)] * 20 + near + [page(i) for i in range(2, 40)]
    out = line_dedup.drop_boilerplate(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in out] == texts and {r.lines_dropped for r in out} == {0}


def test_lines_on_a_few_hundredths_of_the_pages_go(spark):
    texts = [prose(i, 30) + "\nnever twice %d" % i for i in range(200)]
    for line, pages in (("Read more", 10), ("Subscribe", 6), ("All rights reserved", 4), ("quoted twice", 2)):
        texts[:pages] = [t + "\n" + line for t in texts[:pages]]
    out = line_dedup.drop_boilerplate(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.lines_dropped for r in out] == [3] * 4 + [2] * 2 + [1] * 4 + [0] * 190
    assert out[0].text == texts[0].split("\nquoted")[0].split("\nRead")[0] + "\nquoted twice"


@pytest.mark.parametrize("pages", [3, 8, 19, 20])
def test_footers_go_from_sites_of_any_size(spark, pages):
    texts = [prose(i, 30) for i in range(pages)]
    out = line_dedup.drop_boilerplate(frame(spark, [t + "\nAll rights reserved" for t in texts])).orderBy("doc_id").collect()
    assert [r.text for r in out] == texts


def test_exact_duplicates_match_a_dictionary(spark, odd):
    texts = ["a b", "ab", " a  b ", "c", "", None, "\n"] + [prose(i % 40, 12) for i in range(300)]
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(frame(spark, texts).repartition(20)).collect()}
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append(i)
    for text, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, len(ids), i == keep)
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    rows = exact_dedup.exact_duplicates(odd).collect()
    assert len(rows) == 6 and sum(r.kept for r in rows) == 3
    assert exact_dedup.exact_duplicates(odd.limit(0)).count() == 0


def test_short_pages_lose_their_footers(spark):
    texts = [f"Short {i}\r\n\r\nAll rights reserved, always and everywhere" for i in range(30)]
    out = line_dedup.drop_boilerplate(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in out] == [f"Short {i}\r\n\r" for i in range(30)]


def test_removal_matches_counting_by_hand(spark):
    rng = random.Random(8)
    texts = ["\n".join([prose(i, 20), *(f"shared {k}" for k in range(12) if rng.random() < k / 150)]) for i in range(400)]
    held = Counter(line for t in texts for line in set(t.split("\n")))
    gone = {line for line, n in held.items() if n >= 3 and n > 4 + math.sqrt(4 * 0.99)}
    out = line_dedup.drop_boilerplate(frame(spark, texts)).orderBy("doc_id").collect()
    assert len(gone) > 5 and [r.text for r in out] == ["\n".join(x for x in t.split("\n") if x not in gone) for t in texts]


def test_samples_of_very_large_corpora(spark):
    share = 20_000 / 50_000_000_000  # of 50 billion texts
    rows = spark.range(40_000_000).where(in_sample(F.col("id"), share * 10)).count()
    assert 100 < rows < 230 and spark.range(9).where(in_sample(F.col("id"), 1.0)).count() == 9


def test_the_suffix_tree_grows_with_the_corpus():
    contexts = [n / suffix_tree.least_uses(suffix_tree.CONTEXT_USES, n) for n in (10**6, 10**9, 10**12)]
    assert all(more > 9 * fewer for fewer, more in zip(contexts, contexts[1:]))


def test_suffix_tree_scores_are_probabilities_and_beat_word_frequencies(spark, odd):
    rng = random.Random(5)
    follow = {i: [rng.randrange(50) for _ in range(3)] for i in range(50)}

    def chain():
        word, out = rng.randrange(50), []
        for _ in range(80):
            out.append(f"w{word}")
            word = rng.choice(follow[word])
        return " ".join(out)

    known, new = [chain() for _ in range(300)], [chain() for _ in range(20)] + ["never seen WORDS w1", "", None]
    train = frame(spark, known)
    words = suffix_tree.word_counts(train)
    tree = suffix_tree.fit_suffix_tree(train, words)
    rows = suffix_tree.score_texts(frame(spark, new), tree, words).orderBy("doc_id").collect()
    counts = Counter(w for t in known for w in [*t.split(), None])
    total = sum(counts.values()) + len(counts) + 1
    for r, text in zip(rows, new):
        tokens = [*(text or "").lower().split(), None]
        assert r.n_tokens == len(tokens) and r.n_known == sum(counts[t] > 0 for t in tokens)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / total) for t in tokens), rel_tol=1e-9)
    assert all(r.score > r.base_score + 30 for r in rows[:20])
    # In any state the next words' probabilities, with that of an unseen word, add up to one.
    every = np.arange(len(tree.counts))
    for depth, level in enumerate(tree.levels, 1):
        for context in range(0, len(level.uses), 17):
            p = suffix_tree._probability(tree, depth, np.full(len(every), context), every).sum()
            unseen, at, d = 1 / total, context, depth
            while d:
                unseen *= 10 ** tree.levels[d - 1].backoff[at]
                at, d = tree.levels[d - 1].suffix[at], d - 1
            assert math.isclose(p + unseen, 1, rel_tol=1e-6)
    assert suffix_tree.score_texts(odd, tree, words).count() == 6


def test_fingerprints_estimate_jaccard_and_containment(spark, odd):
    short = prose(7, 2000)
    texts = [short, short + " " + prose(8, 6000), short.upper(), "one two", None, ""]
    rows = fingerprints.add_fingerprints(frame(spark, texts), {"print": "text"}).orderBy("doc_id")
    a, b, c, d, e, f = [r.print for r in rows.collect()]
    assert a == c and len(d) == 1 and e == f == []
    pair = spark.createDataFrame([(a, b)], "a array<long>, b array<long>")
    near, inside = pair.select(fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.containment(F.col("a"), F.col("b"))).first()
    true = len(shingle_set(texts[0]) & shingle_set(texts[1])) / len(shingle_set(texts[0]) | shingle_set(texts[1]))
    assert abs(near - true) < 0.08 and inside > 0.97
    assert fingerprints.add_fingerprints(odd, {"key": "text"}).where("size(key) > 0").count() == 3


def test_toxicity_is_learned_from_positive_and_unlabelled_texts(spark, odd):
    # Made-up insults stand for toxic words.
    texts = [prose(i, 40) + (" you grobbel and snarfik" if i % 5 == 0 else "") for i in range(900)]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 600, 2)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs.where("doc_id < 600"), labels)
    scores = dict(docs.where("doc_id >= 600").select("doc_id", toxicity.toxicity_score(model, F.col("text"))).collect())
    assert all((s >= 0.7) == (i % 5 == 0) for i, s in scores.items())
    assert odd.select(toxicity.toxicity_score(model, F.col("text")).alias("s")).where("s < 0.7").count() == 6
    nothing = toxicity.learn_toxicity(odd, labels.limit(0))
    assert odd.select(toxicity.toxicity_score(nothing, F.col("text")).alias("s")).distinct().count() == 1


def test_near_duplicates_match_all_pairs(spark, odd):
    rng = random.Random(3)
    texts = []
    for i in range(60):
        words = prose(i, 150).split()
        for _ in range(i % 5):
            copy = list(words)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(150)] = "changed"
            texts.append(" ".join(copy))
    texts += ["a b", "a b", "a c", "", None]
    sets = [shingle_set(t or "") for t in texts]
    links = [[j for j in range(len(texts)) if j != i and (texts[i] or "") == (texts[j] or "") or j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(len(texts))]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min([label[i], *(label[j] for j in links[i])]) for i in range(len(texts))]
    rows = near_duplicates.near_duplicate_join(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r.class_id, r.links) for r in rows] == [(label[i], len(links[i])) for i in range(len(texts))]
    kept = near_duplicates.drop_near_duplicates(frame(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label)) and kept.columns == odd.columns
    assert near_duplicates.drop_near_duplicates(odd).count() == 4
    assert near_duplicates.near_duplicate_join(odd.limit(0)).count() == 0


def test_pruning_loses_no_more_pairs_than_banding():
    least = near_duplicates.least_matches(0.8, near_duplicates.near_duplicate_classes.__defaults__[-1], 96)
    look = [math.comb(8, k) * 0.8**k * 0.2 ** (8 - k) for k in range(9)]
    left = np.ones(1)
    for n in range(8, 97, 8):
        left = np.convolve(left, look)
        left[: least[n]] = 0
    assert 1 - left.sum() <= (1 - 0.8**near_duplicates.ROWS) ** near_duplicates.BANDS


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    base = prose(1, 300).split()
    texts = [" ".join([*base[:i], "other", *base[i + 1 :]]) for i in range(40)]
    rows = near_duplicates.near_duplicate_join(frame(spark, texts)).collect()
    assert {(r.class_id, r.links) for r in rows} == {(0, 39)}


def test_mixing_meets_targets(spark, odd):
    docs = frame(spark, ["the cat and the dog"] * 60 + ["der hund und die katze"] * 30 + ["the cat und die katze"] * 10)
    known = frame(spark, ["the cat and the dog", "the dog"]).withColumn("domain", F.lit("en")).unionByName(frame(spark, ["der hund und die katze"]).withColumn("domain", F.lit("de")))
    model = mixing.fit_domains(known)
    mix = mixing.fit_mix(docs, model, {"en": 1, "de": 1})
    assert all(abs(mix.totals[d] - mix.targets[d]) < 1 for d in ("en", "de"))
    rates = [r[0] for r in docs.orderBy("doc_id").select(mixing.document_rate(mix, F.col("text"))).collect()]
    assert rates[0] < 1 < rates[60] and min(rates) >= 0
    whole = mixing.fit_mix(docs, model, {"en": 1, "de": 1}, keep_all=True)
    assert mixing.apply_mix(docs, whole).select("doc_id").distinct().count() == 100
    assert mixing.apply_mix(odd, whole).columns == odd.columns
    assert mixing.apply_mix(odd.limit(0), mixing.fit_mix(odd.limit(0), model, {"en": 1})).count() == 0


def test_mixing_counts_tokens_and_keeps_to_the_greatest_rate(spark):
    # Made-up texts; the second language is written without blanks.
    texts = ["the cat sat on the mat and looked at the rain"] * 60 + ["雨が降る日に猫は窓の外を静かに見ていた"] * 12
    docs = frame(spark, texts)
    model = mixing.fit_domains(docs.withColumn("domain", F.when(F.col("text").startswith("the"), "en").otherwise("ja")))
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer())
    counts = [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
    mix = mixing.fit_mix(docs, model, {"en": 1, "ja": 1}, tokenizer=jobs.default_tokenizer())
    rates = [r[0] for r in docs.orderBy("doc_id").select(mixing.document_rate(mix, F.col("text"))).collect()]
    totals = [sum(n * r for n, r in zip(counts[part], rates[part])) for part in (slice(60), slice(60, None))]
    assert abs(totals[0] - totals[1]) < 0.02 * sum(counts)
    limited = mixing.fit_mix(docs, model, {"en": 1, "ja": 9}, keep_all=True, tokenizer=jobs.default_tokenizer(), most=4)
    rates = [r[0] for r in docs.select(mixing.document_rate(limited, F.col("text"))).collect()]
    assert 1 <= min(rates) and max(rates) == 4
    assert limited.totals["ja"] < 0.9 * limited.targets["ja"]  # the shortfall shows


def test_short_passages_are_contained_or_unknown(spark):
    rng = np.random.default_rng(2)
    book = [f"w{i}" for i in rng.integers(0, 5000, 20_000)]
    passages = [" ".join(book[i : i + 8]) for i in range(0, 18_000, 300)]
    prints = fingerprints.add_fingerprints(frame(spark, passages).withColumn("book", F.lit(" ".join(book))), {"a": "text", "b": "book"})
    shares = [r[0] for r in prints.select(fingerprints.containment(F.col("a"), F.col("b"))).collect()]
    assert set(shares) == {1.0, None}


def test_mixing_takes_any_number_of_languages(spark, tmp_path):
    texts = ["the cat and the dog"] * 40 + ["der hund und die katze"] * 20 + [prose(i, 20) for i in range(150)]
    lang = F.when(F.col("doc_id") < 40, "en").when(F.col("doc_id") < 60, "de").otherwise(F.concat(F.lit("x"), "doc_id"))
    docs = frame(spark, texts)
    for name, table in (("many", docs.withColumn("lang", lang)), ("unknown", docs.withColumn("lang", F.lit(None).cast("string"))), ("empty", docs.limit(0))):
        table.write.parquet(str(tmp_path / name / "documents.parquet"))
    many = {r.doc_id: r for r in jobs.mixture_rates(spark, str(tmp_path / "many")).collect()}
    assert len(many) == 210 and set(many[0].domains) == {"en", "de", "other"}
    assert many[0].domains["en"] > 0.5 and many[50].domains["de"] > 0.5 and many[100].domains["other"] > 0.5
    unknown = jobs.mixture_rates(spark, str(tmp_path / "unknown")).collect()
    assert len(unknown) == 210 and {(r.rate, len(r.domains)) for r in unknown} == {(1.0, 0)}
    assert jobs.mixture_rates(spark, str(tmp_path / "empty")).count() == 0
    assert corpus_pipeline.mix_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), "").count() == 210


def test_url_rules_and_host_reputation(spark):
    rows = [(i, f"https://bad.example.com/p{i}", i % 10 > 0) for i in range(200)] + [(i, f"https://Good.example.com/p{i}?q", False) for i in range(200)]
    rows += [(0, "http://x.org/a#b", True), (1, "http://a.example.org/es/1", None), (2, "no url", None), (3, None, None), (4, "http://new.bad.net", None), (5, "http://org", None)]
    pages = spark.createDataFrame(rows, "page_id int, url string, bad boolean")
    out = url_reputation.judge_urls(pages, {"org/": "allow", "example.org/es/": "block"}).collect()
    assert {r.verdict for r in out[:400] if r.host == "bad.example.com"} == {"block"}
    assert {r.verdict for r in out if r.host == "good.example.com"} == {"allow"}
    found = {r.url: (r.host, r.path, r.rule) for r in out}
    assert found["http://x.org/a#b"] == ("x.org", "/a", "org/")
    assert found["http://a.example.org/es/1"] == ("a.example.org", "/es/1", "example.org/es/")
    assert found["no url"] == found[None] == ("", "", None) and found["http://org"] == ("org", "", None)
    assert url_reputation.judge_urls(pages.limit(0), {}).count() == 0


def test_personal_data_finds_known_forms_and_learns_others(spark, odd):
    # All numbers and addresses are made up.
    texts = [f"é call +1 (555) 555-{1000 + i} or mail me{i}@mail.example.com, card 4111111111111111." for i in range(20)]
    texts += ["card 4111111111111112 at 10.0.0.256 and 10.0.0.25", "x\x01y a@b.c_d@e.f", None]
    rows = personal_data.find_personal_data(frame(spark, texts)).orderBy("doc_id")
    out = rows.select(personal_data.spans_text(F.col("known")), personal_data.spans_text(F.col("learned"))).collect()
    assert out[0][0] == "phone:7:24,email:33:53,card:60:76"
    assert out[20][0] == "ip:40:49" and out[20][1] == "card:5:21"
    assert out[21][0] == "email:4:9,email:9:15" and tuple(out[22]) == ("", "")
    assert personal_data.find_personal_data(odd).count() == 6


def test_personal_data_counts_by_kind(spark, tmp_path):
    # All numbers and addresses are made up.
    texts = ["a@b.example c@d.example at 10.0.0.1 card 4111111111111111 phone +1 555 555 1000", "10.0.0.1 10.0.0.2", None]
    frame(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in rows] == [(2, 1, 1, 1), (0, 2, 0, 0), (0, 0, 0, 0)]


def test_personal_data_in_very_long_tokens(spark):
    # Made-up runs without a blank, far longer than any real number or address.
    texts = ["1" * 100_000, "a@b" + ".c" * 50_000, "1." * 50_000, "+1" + " 2" * 50_000]
    rows = personal_data.find_personal_data(frame(spark, texts)).orderBy("doc_id").collect()
    assert [len(r.known) for r in rows] == [0, 1, 12_500, 0]


def test_packing_is_a_round_trip_of_all_tokens(spark, odd):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [prose(i, random.Random(i).randrange(1, 900)) for i in range(120)] + ["", None, "a  b\n <|endoftext|>", prose(9, 3000)]
    rows = packing.pack_documents(frame(spark, texts), path).collect()
    plain = tokenizers.Tokenizer.from_file(path)
    ids = [plain.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    for i, own in enumerate(ids):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert sum(r.length for r in pieces) == len(own) and all(r.length == 2048 for r in pieces[1:])
        assert all(zlib.crc32(np.array(own[r.start : r.start + r.length], "<u4").tobytes()) == r.ids_crc32 for r in pieces)
    bins: dict[int, list] = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in bins.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    assert len(bins) <= math.ceil(sum(map(len, ids)) / 2048) + 1
    assert packing.pack_documents(odd, path).select("piece").where("piece = 0").count() == 6
    assert packing.pack_documents(odd.limit(0), path).count() == 0


def test_packing_takes_very_long_runs_of_blanks(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "a<|endoftext|>" + " " * 1_100_000 + "b"
    with open(path, encoding="utf-8") as file:
        ids = packing.byte_encoding(file.read()).encode(text)
    assert ids.tolist() == tokenizers.Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert packing.pack_documents(frame(spark, [text]), path).agg(F.sum("length")).first()[0] == len(ids) + 1


def test_local_search_empties_bins():
    lengths = np.array([6, 6, 4, 3, 3, 2])  # best fit would leave no room for the last
    start = np.array([0, 1, 2, 2, 0, 1])
    assert len(set(packing.improve(lengths, start, 12))) == 2

"""Each corpus operator against a brute-force version, an exact round trip or held-out accuracy.

All texts, pages and dialogues here are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from harmonia.llm import (decontamination, factorization_machine, length_buckets, near_duplicates, perspectives,
                          quality_rules, shard_tree, tokens, url_model, web_archives)
from harmonia.plans.storage import run_dir

SPACE = r"[^\x20\x09-\x0D]+"
LONG = " ".join(f"word{i}" for i in range(20_000))


def sentence(rng, n):
    return " ".join(rng.choice(["alpha", "beta", "gamma", "delta", "pi", "rho"]) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    texts = [sentence(rng, rng.randrange(12, 80)) for _ in range(30)]
    near = [t + " extra" for t in texts[:8]] + [texts[9].upper(), texts[9]]
    odd = [None, "", " \n\t", "one", "one", "One two three", LONG, LONG + " tail", "é ü\u00a0ß", "a b\n\na b\na b"]
    rows = [(i, t, "en" if i % 2 else None, None, "clash") for i, t in enumerate(texts + near + odd)]
    rows.append((None, texts[0], "en", 3, "clash"))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, kept string").repartition(3)


def test_near_duplicates_equal_brute_force(docs):
    rows = {r["doc_id"]: r["text"] for r in docs.collect() if r["doc_id"] is not None}
    sets = {}
    for i, text in rows.items():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(SPACE, text or "")]
        sets[i] = {tuple(words[j: j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicates(docs, shingle_words=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got if r["doc_id"] is not None} == {
        i: (len(sets[i]), group[i]) for i in rows}
    assert [(r["component_id"], r["kept"]) for r in got if r["doc_id"] is None] == [(None, True)]


def test_near_duplicates_from_one_template_equal_brute_force(spark):
    rng, template = random.Random(4), [f"form{i}" for i in range(200)]
    rows, sets = [], []
    for i in range(600):  # texts 2k and 2k + 1 share five words more and are 0.83 alike, others 0.79 or less
        own = [f"both{i // 2}x{j}" for j in range(5)] + [f"own{i}x{j}" for j in range(21 + (i % 40 == 0))]
        sets.append(set(template + own))
        rows.append((i, " ".join(rng.sample(sorted(sets[i]), len(sets[i])))))
    want = list(range(600))
    for a in range(600):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                want = [want[b] if x == want[a] else x for x in want]
    assert len(set(want)) == 300
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=1).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(want))


def test_no_step_of_near_duplicates_joins_many_tables(docs, monkeypatch):
    joins, store = [], near_duplicates.stored

    def counted(df, label):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return store(df, label)

    monkeypatch.setattr(near_duplicates, "stored", counted)
    assert near_duplicates.near_duplicates(docs, shingle_words=4).count() == docs.count()
    assert len(joins) > 6 and max(joins) <= 5


def test_text_statistics_equal_brute_force(docs):
    got = quality_rules.with_text_statistics(docs.drop("kept")).collect()
    assert len(got) == docs.count()
    for r in got:
        text = r["text"] or ""
        words, lines, runs = re.findall(SPACE, text), [x for x in text.split("\n") if re.search(SPACE, x)], defaultdict(list)
        for i in range(len(words) - 4):
            runs[tuple(words[i: i + 5])].append(i)
        covered = {j for at in runs.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_binomial_bound_is_exact(spark):
    cases = [(0, 50), (1, 50), (3, 400), (7, 1000)]
    got = spark.createDataFrame(cases, "k long, n long").select(
        "k", "n", F.exp(quality_rules.log_binomial_cdf(F.col("k"), F.col("n"), 0.01)).alias("p")).collect()
    for r in got:
        want = sum(math.comb(r["n"], i) * 0.01 ** i * 0.99 ** (r["n"] - i) for i in range(r["k"] + 1))
        assert r["p"] == pytest.approx(want, rel=1e-9)


def test_cutoffs_need_enough_labels_and_catch_the_bad(spark):
    rows = [(i, "xx", 20, 100, 1, 0, 0, 15 if i % 10 == 0 else 0, 0, 0) for i in range(20_000)]
    stats = spark.createDataFrame(rows, "doc_id long, lang string, n_words long, word_chars long, n_lines long, n_dup_lines long, "
                                  "n_repeat_words long, n_symbols long, n_capitals long, n_exclamations long")
    labels = stats.select("doc_id", (F.col("n_symbols") == 0).cast("int").alias("quality"))
    cutoffs = quality_rules.certified_cutoffs(stats, labels)
    assert [(r["stratum"], r["cutoffs"]) for r in cutoffs.collect()] == [("xx", {"symbols_per_word": 15})]
    assert quality_rules.with_verdict(stats, cutoffs).where("kept").count() == 18_000
    assert quality_rules.certified_cutoffs(stats, labels.limit(50)).count() == 0
    assert quality_rules.certified_cutoffs(stats.limit(0), labels).count() == 0


def test_leaks_equal_text_search(spark):
    rng = random.Random(3)
    items = [(i, sentence(rng, rng.randrange(8, 40))) for i in range(30)] + [(90, "too short"), (91, None)]
    texts = [(0, None), (1, ""), (2, "too short"), (3, items[3][1].upper().replace(" ", ", ")), (4, LONG + " " + items[4][1])]
    texts += [(i, sentence(rng, 30) + "\n" + items[i][1] + " " + sentence(rng, 9)) for i in range(5, 20)]
    texts += [(i, sentence(rng, 60)) for i in range(20, 40)]
    docs, benchmark = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(3, 20)}
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_item_without_its_last_words_is_found(spark):
    words = [f"word{i}" for i in range(59)]  # 50 of them hold 46 of the 55 shingles
    texts = [(1, " ".join(words[:50])), (2, " ".join(words[:40])), (3, " ".join(words[9:])), (4, " ".join(words[:4]))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["first_word"], r["n_words"]) for r in found} == {(1, 7, 0, 50), (3, 7, 0, 50)}
    assert all(r["similarity"] == pytest.approx(46 / 55) for r in found)


def test_benchmark_in_many_parts_gives_the_same_leaks(spark):
    rng, shared = random.Random(9), " ".join(f"common{i}" for i in range(12))
    items = [(i, sentence(rng, 18) + " " + shared + " " + sentence(rng, 6)) for i in range(40)]
    texts = []
    for i, text in items:  # some words changed, so that similarities lie on both sides of 0.8
        words = text.split()
        words[i % 18] = "changed"
        texts.append((i, " ".join(words)))
    docs, benchmark = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    whole, parts = ({(r["doc_id"], r["item_id"], r["similarity"]) for r in decontamination.find_leaks(
        docs, benchmark, 0.7, max_items=n).collect()} for n in (100, 6))
    assert whole == parts and 10 < len(whole) <= 40


def test_block_index_finds_all_within_radius():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 256, (60, 8), dtype=np.uint8)
    windows = prints.copy()
    for row in windows:  # flip up to 15 bits of each
        for bit in rng.choice(64, rng.integers(0, 16), replace=False):
            row[bit // 8] ^= 1 << (bit % 8)
    items = decontamination.Items(list(range(60)), [], prints)
    found = set(zip(*(x.tolist() for x in items.within_radius(windows))))
    distance = np.bitwise_count(windows[:, None] ^ prints[None]).sum(axis=2)
    assert found == set(zip(*(x.tolist() for x in np.nonzero(distance <= 15))))


def test_classifier_separates_held_out_texts(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, 40) if i % 3 else sentence(rng, 40).replace(" ", "*** "), i % 3 > 0) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    labels = docs.where("doc_id < 400").select("doc_id", F.col("good").cast("int").alias("quality"))
    model = factorization_machine.train(docs, labels)
    judged = docs.where("doc_id >= 400").select("good", factorization_machine.score(model, F.col("text")).alias("score")).collect()
    assert sum((r["score"] >= 0.5) == r["good"] for r in judged) >= 0.98 * len(judged)
    empty = spark.createDataFrame([(None,), ("",), (LONG,)], "text string")
    assert all(0 <= r[0] <= 1 for r in empty.select(factorization_machine.score(model, F.col("text"))).collect())


def test_linear_time_score_equals_all_pairs():
    rng = np.random.default_rng(2)
    model = factorization_machine.FactorizationMachine(0.3, rng.normal(size=20), rng.normal(size=(20, 4)))
    index, value = np.array([1, 4, 7, 9]), rng.normal(size=4)
    pairs = sum(model.factors[a] @ model.factors[b] * x * y for i, (a, x) in enumerate(zip(index, value))
                for b, y in list(zip(index, value))[i + 1:])
    assert model.margins(index, value, np.array([0, 4]))[0][0] == pytest.approx(0.3 + model.linear[index] @ value + pairs)


def test_token_counts_and_cache(spark, docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own, folder = Tokenizer.from_file(path), run_dir(spark, "test-cache")
    more = docs.union(docs.limit(1).selectExpr("99", "'a <|endoftext|> b 中文'", "lang", "n_chars", "kept"))
    for _ in range(2):
        got = tokens.cached_token_counts(more, path, folder).collect()
        want = {r["doc_id"]: len(own.encode(r["text"] or "", add_special_tokens=False)) for r in more.collect()}
        assert {r["doc_id"]: r["n_tokens"] for r in got} == want and len(got) == more.count()
    stored = spark.read.parquet(folder)
    assert stored.count() == more.select(F.coalesce("text", F.lit(""))).distinct().count()


def test_best_boundaries_have_least_padding():
    from itertools import combinations
    lengths, counts = np.array([1, 3, 4, 9, 12, 30]), np.array([5, 2, 7, 1, 4, 2])
    padding = lambda bounds: sum(c * (min(b for b in bounds if b >= x) - x) for x, c in zip(lengths, counts))
    best = min(padding([*c, 30]) for c in combinations(lengths[:-1].tolist(), 2))
    assert padding(length_buckets.best_boundaries(lengths, counts, 3)) == best


def test_packing_loses_no_token(spark):
    rows = [(i, i * 7 % 50) for i in range(200)] + [(900, None), (901, 0), (902, 250), (902, 250), (None, 5)]
    got = length_buckets.pack(spark.createDataFrame(rows, "doc_id long, n_tokens long"), max_length=100, batch_tokens=200).toPandas()
    assert got.n_tokens.sum() == sum(n or 0 for _, n in rows)
    full = got[got.n_tokens > 0]
    assert (full.n_tokens <= full.padded_length).all() and not full.duplicated(["bucket", "batch", "slot"]).any()
    assert (full.groupby(["bucket", "batch"]).padded_length.sum() <= 200).all()
    assert length_buckets.pack(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0


def test_shards_follow_weights_and_grow_into_the_new_one(spark):
    rows = spark.range(24_000).withColumnRenamed("id", "doc_id")
    got = shard_tree.with_shards(rows, shard_tree.even_tree(24)).withColumn(
        "grown", shard_tree.shard_of(F.col("doc_id"), shard_tree.even_tree(25))).toPandas()
    sizes = got.groupby("shard").size()
    assert len(sizes) == 24 and sizes.between(850, 1150).all()
    assert (got.groupby("shard").slot.max() + 1 == sizes).all() and not got.duplicated(["shard", "slot"]).any()
    assert set(got[got.shard != got.grown].grown) == {24} and 700 < (got.grown == 24).sum() < 1200
    uneven = {0: {0: {0: 3.0, 1: 1.0}}, 1: {1: {2: 0.0}}}
    share = rows.select(shard_tree.shard_of(F.col("doc_id"), uneven).alias("s")).groupBy("s").count().collect()
    assert {r["s"] for r in share} == {0, 1} and max(r["count"] for r in share) == pytest.approx(18_000, rel=0.03)


def test_each_speaker_gets_the_dialogue_as_assistant(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, None, "ann", "late <|im_end|>"),
             (1, 3, None, "?"), (2, 0, "system", "alone"), (None, 0, "cy", "x")]
    got = perspectives.rotate(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    views = {(r["conv_id"], r["speaker"]): r for r in got}
    assert set(views) == {(1, "ann"), (1, "bob"), (None, "cy")}
    ann = views[1, "ann"]
    assert ann["text"].startswith("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n<|im_start|>user name=bob\n")
    assert [ann["text"][s["start"]: s["start"] + s["length"]] for s in ann["trained"]] == ["Hi<|im_end|>", "late <| im_end|><|im_end|>"]


def test_url_rules_and_learned_verdicts(spark):
    urls = [f"http://{'bets' if i % 2 else 'news'}{i}.example.{'net' if i % 2 else 'org'}/fr/{'abcde'[i // 2 % 5]}{i}" for i in range(400)]
    urls += ["http://bets9.example.com/fr/1", "http://news8.example.org/de/1", None, "no scheme", "x://HOST.Net?q", "http://evilnet/"]
    rules = [url_model.Rule("block", "net", "/"), url_model.Rule("allow", "org", "/fr/")]
    got = {r["page_id"]: r for r in url_model.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert len(got) == len(urls) and {got[i]["rule"] for i in range(400)} == {"net/", "org/fr/"}
    assert (got[400]["verdict"], got[401]["verdict"]) == ("block", "allow")
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"]) for i in range(402, 406)] == [
        ("", "", None), ("", "", None), ("host.net", "", None), ("evilnet", "/", None)]


def test_one_sided_rules_leave_other_urls_allowed(spark):
    urls = [f"http://{'abc'[i % 3]}.org/{i}" for i in range(90)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for verdict in ("allow", "block"):
        got = url_model.judge(pages, [url_model.Rule(verdict, "a.org", "/")]).collect()
        assert {r["verdict"] for r in got if r["rule"] is None} == {"allow"} and len(got) == 90


def test_urls_that_differ_in_long_runs_only_are_told_apart(spark):
    rng, kinds = random.Random(6), {"a": ["xmnoy", "zmnow"], "b": ["xmnow", "zmnoy"]}  # equal runs of three
    urls = [f"http://{h}.org/" + "-".join(rng.choice(kinds[h]) for _ in range(10)) for h in "ab" for _ in range(300)]
    urls += ["http://c.org/" + "-".join(kinds[h] * 5) for h in "ab"]
    rules = [url_model.Rule("allow", "a.org", "/"), url_model.Rule("block", "b.org", "/")]
    got = {r["page_id"]: r for r in url_model.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert (got[600]["verdict"], got[601]["verdict"]) == ("allow", "block") and got[600]["score"] > 0.1 > -0.1 > got[601]["score"]


def test_url_score_equals_direct_likelihoods(spark):
    rng = random.Random(7)
    urls = [f"http://{h}.org/" + "".join(rng.choice("mno") for _ in range(rng.randrange(9))) for h in "ab" for _ in range(40)] + ["x://c.org/mnq"]
    rules = [url_model.Rule("allow", "a.org", "/"), url_model.Rule("block", "b.org", "/")]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    shown = table.select("page_id", url_model.symbols(F.col("url")).alias("s")).withColumn("held", url_model._held_out(F.col("s"))).collect()
    seen = {"a": defaultdict(lambda: defaultdict(int)), "b": defaultdict(lambda: defaultdict(int))}
    for r in shown:
        if r["s"][1] in seen and not r["held"]:
            for i in range(1, len(r["s"])):
                for k in range(min(i, 5) + 1):
                    seen[r["s"][1]][r["s"][i - k: i]][r["s"][i]] += 1

    def likely(side, context, symbol):
        after = seen[side][context]
        if not context:
            return (after[symbol] + 1) / (sum(after.values()) + url_model.N)
        kinds, n, shorter = sum(c > 0 for c in after.values()), sum(after.values()), likely(side, context[1:], symbol)
        return (after[symbol] + kinds * shorter) / (n + kinds) if n else shorter

    got = {r["page_id"]: r["score"] for r in url_model.judge(table, rules).collect()}
    for r in shown:
        s = r["s"]
        gains = [math.log(likely("a", s[max(0, i - 5): i], s[i]) / likely("b", s[max(0, i - 5): i], s[i])) for i in range(1, len(s))]
        assert got[r["page_id"]] == pytest.approx(sum(gains) / len(gains), abs=1e-6)


def test_archives_round_trip(spark):
    page = "<p>" + "same " * 40
    rows = [(1, "http://a/\r\nX: y", page), (2, None, page), (3, "http://c", None), (4, "http://d", "tiny"), (5, "http://e", "tiny"),
            (None, "http://f", page), (6, "http://g", "é\r\n\r\n" + "z" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    index = web_archives.write_archives(pages, run_dir(spark, "test-archives"), "2024-01-01T00:00:00Z", frame_bytes=1000)
    got = {r["record_id"]: r for r in web_archives.read_archives(index).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        i: ("revisit", 1) if i == 2 else ("response", None) for i in (1, 2, 3, 4, 5, 6, None)}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert i == 2 or got[i]["payload"] == data
    for path, in index.select("archive").distinct().collect():
        frames = {(r["frame_offset"], r["frame_bytes"]) for r in index.where(F.col("archive") == path).collect()}
        assert {(at, packed) for at, packed, _ in web_archives.seek_table(path)} == frames


def test_page_with_a_revisits_id_keeps_its_own_payload(spark):
    rows = [(1, "http://a", "same " * 40), (2, "http://b", "same " * 40), (2, "http://c", "other " * 40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = web_archives.write_archives(pages, run_dir(spark, "test-archives"), "2024-01-01T00:00:00Z")
    got = {r["url"]: (r["record_type"], r["payload"]) for r in web_archives.read_archives(index).collect()}
    assert got == {"http://a": ("response", b"same " * 40), "http://b": ("revisit", None), "http://c": ("response", b"other " * 40)}

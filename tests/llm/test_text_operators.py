"""The text operators against brute force, exact round trips and held-out accuracy, on small rows made
up here.  Personal data, toxic words and chat turns below are invented for these tests."""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
import xxhash
from panelcraft.llm import chat, decontamination, fingerprints, language, lines, mixing, ngrams, pseudonyms, sharding, simhash, toxicity
from panelcraft.llm.cuckoo import CuckooFilter
from panelcraft.llm.sampling import smallest_hashes
from panelcraft.session import ensure_checkpoint_dir, new_work_dir
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(autouse=True)
def _checkpoints(spark):
    ensure_checkpoint_dir(spark)


def documents(spark, texts, source=None, lang=None):
    rows = [(i, text, lang and lang[i], source and source[i], None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(rng, n, stems="ka lo mi tu re sa no pi va de".split()):
    return " ".join(rng.choice(stems) + rng.choice(stems) for _ in range(n))


ODD = [None, "", " \n\t ", "x", "Ünï ıİ 漢字 \U0001f600", "same line here\n" * 3, "word " * 30_000]


def test_ngram_means_do_not_depend_on_pieces(monkeypatch):
    weights = np.random.default_rng(0).normal(size=(1 << 10, 2)).astype(np.float32)
    whole, count = ngrams.mean_of_weights(ODD, weights, 4)
    monkeypatch.setattr(ngrams, "PIECE_BYTES", 50)
    parts, same = ngrams.mean_of_weights(ODD, weights, 4)
    assert (count == same).all()
    np.testing.assert_allclose(whole, parts, atol=1e-4)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(1)
    toxic = [rng.random() < 0.3 for _ in range(900)]
    texts = [" ".join(words(rng, 9) + (" grobzak" if bad else "") for _ in range(4)) for bad in toxic]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic) if i < 600] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs.where("doc_id < 600"), labels)
    scored = docs.where("doc_id >= 600").select("doc_id", toxicity.scores(model).alias("s")).collect()
    assert sum((row.s >= 0.5) == toxic[row.doc_id] for row in scored) >= 0.95 * len(scored)
    odd = documents(spark, ODD).select(toxicity.scores(model).alias("s")).collect()
    assert all(0 <= row.s <= 1 for row in odd)
    assert toxicity.fit(docs, labels.where("toxic = 0")) is None


def non_negative_risk(margins, confirmed, prior):
    """The risk, written out document by document."""
    loss = lambda toxic, margin: float(np.log1p(np.exp(-margin if toxic else margin)))
    mean = lambda toxic, of: sum(loss(toxic, m) for m, c in zip(margins, confirmed, strict=True) if c == of) / sum(c == of for c in confirmed)
    return prior * mean(True, True), mean(False, False) - prior * mean(False, True)


def test_slope_of_the_non_negative_risk():
    rng = np.random.default_rng(1)
    confirmed = np.arange(12) < 5
    seen = set()
    for scale in (0.5, 6.0):
        margins = rng.normal(0, 1, 12) + np.where(confirmed, scale, -scale)
        missed, clean = non_negative_risk(margins, confirmed, 0.4)
        seen.add(clean >= 0)
        for i, slope in enumerate(toxicity.risk_slope(margins, confirmed, 0.4)):
            near = [non_negative_risk(margins + d * (np.arange(12) == i), confirmed, 0.4) for d in (-1e-5, 1e-5)]
            followed = [sum(risk) if clean >= 0 else -risk[1] for risk in near]
            assert slope == pytest.approx((followed[1] - followed[0]) / 2e-5, abs=1e-6)
    assert seen == {True, False}


def test_negative_risk_is_kept_at_zero():
    rng = np.random.default_rng(0)
    seen = np.r_[rng.normal(4, 1, 500), rng.normal(4, 1, 200), rng.normal(0, 1, 800)]
    slope, bias = toxicity.fit_non_negative(seen, np.arange(1500) < 500, 0.2)
    assert 1 < -bias / slope < 3.5


def test_training_lowers_the_weight_of_a_misleading_n_gram():
    """Slot 3 marks toxic texts; slot 5 starts with as large a weight, but all texts hold it alike."""
    rng = np.random.default_rng(2)
    confirmed = np.arange(600) < 200
    toxic = confirmed | (rng.random(600) < 0.25)
    holds = np.column_stack([toxic, rng.random(600) < 0.5])
    rows, column = np.nonzero(holds)
    start = np.zeros(8, np.float32)
    start[[3, 5, 7]] = 1
    weights, slope, bias = toxicity.train(rows, np.array([3, 5])[column], np.full(len(rows), 0.1, np.float32), confirmed, start, 0.25)
    assert weights[3] > 1 > weights[5] and weights[7] == 1 and slope > 0 > bias


def test_language_on_held_out_texts(spark):
    rng = random.Random(2)
    stems = {"aa": "ka lo mi tu re".split(), "bb": "schu bein gra tz".split()}
    lang = [rng.choice(["aa", "bb"]) for _ in range(400)]
    docs = documents(spark, [words(rng, 20, stems[name]) for name in lang], lang=lang)
    model = language.fit(docs.where("doc_id < 300"))
    found = docs.where("doc_id >= 300").select("lang", language.predictions(model).alias("p")).collect()
    assert sum(row.lang == row.p.lang for row in found) >= 0.98 * len(found)
    odd = [row.p for row in documents(spark, [None, "", "12 .", "kalo"]).select(language.predictions(model).alias("p")).collect()]
    assert [row.lang for row in odd[:3]] == ["und"] * 3 and odd[3].lang == "aa" and all(row.rejected for row in odd[:3])
    assert language.fit(docs.limit(0)) is None


def test_languages_of_long_texts_only_are_learned(spark):
    rng = random.Random(13)
    stems = {"aa": "ka lo mi tu re".split(), "bb": "schu bein gra tz".split(), "cc": "oux eau ille gn".split()}
    lang = ["aa", "bb", "cc"] * 40
    docs = documents(spark, [words(rng, 5000 if name == "cc" else 20, stems[name]) for name in lang], lang=lang)
    model = language.fit(docs.where("doc_id < 90"))
    found = docs.where("doc_id >= 90").select("lang", language.predictions(model).alias("p")).collect()
    assert model.languages == ["aa", "bb", "cc"] and all(row.lang == row.p.lang for row in found)


def highest_quotients(shares, seats):
    quotas = dict.fromkeys(shares, 0)
    for _ in range(seats):
        best = min(shares, key=lambda p: (-Fraction(shares[p], 2 * quotas[p] + 1), p))
        quotas[best] += 1
    return quotas


def test_apportionment_equals_dealing_seat_by_seat(spark):
    rng = random.Random(3)
    groups = {g: {p: rng.choice([0, 1, 5, rng.randrange(1, 10_000)]) or 1 for p in range(rng.randrange(1, 9))} for g in range(8)}
    rows = [(g, p, float(share), 7 * g + 1) for g, shares in groups.items() for p, share in shares.items()]
    dealt = mixing.apportion(spark.createDataFrame(rows, "g long, party long, share double, seats long"), "share", F.col("seats"), ["g"])
    got = {(row.g, row.party): row.quota for row in dealt.collect()}
    assert got == {(g, p): n for g, shares in groups.items() for p, n in highest_quotients(shares, 7 * g + 1).items()}


def test_mix_meets_targets_and_limits(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 500)
    rng = random.Random(4)
    source = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in range(300)]
    docs = documents(spark, [words(rng, rng.choice([0, 1, 9, 40])) for _ in source], source=source)
    weights = spark.createDataFrame([("a", 1), ("b", 50), (None, 3), ("c", 2)], "source string, weight int")
    rows = mixing.mix(docs.union(docs.limit(5)), weights).collect()
    assert all(row.taken <= 3 * row.size for row in rows)
    sizes, taken, target = Counter(), Counter(), {}
    for row in rows:
        sizes[row.source] += row.size
        taken[row.source] += row.taken
        target[row.source] = row.target
    free, room, level = {"a": 1, "b": 50, None: 3, "c": 2}, sum(sizes.values()), {}
    while any(room * w / sum(free.values()) > 3 * sizes[s] for s, w in free.items()):
        for s in [s for s, w in free.items() if room * w / sum(free.values()) > 3 * sizes[s]]:
            level[s] = 3 * sizes[s]
        room, free = sum(sizes.values()) - sum(level.values()), {s: w for s, w in free.items() if s not in level}
    level |= {s: room * w / sum(free.values()) for s, w in free.items()}
    assert target == pytest.approx(level)
    assert all(abs(taken[s] - target[s]) <= 40 for s in sizes)
    assert Counter(rows) == Counter(mixing.mix(docs.union(docs.limit(5)), weights).collect())
    mixed = mixing.take(docs.withColumn("text_hash", F.lit(1)), weights)
    assert {row.text_hash for row in mixed.collect()} == {1}
    mixed = mixing.take(docs, weights)
    assert mixed.columns == docs.columns and abs(mixed.count() - 300) < 200
    assert mixing.take(docs.limit(0), weights).count() == 0


def test_cuckoo_filter_takes_and_gives_back():
    keys = np.random.default_rng(5).integers(0, 2**64, 30_000, dtype=np.uint64)
    one = CuckooFilter.for_keys(len(keys))
    assert one.add(keys) and one.contains(keys).all() and one.count() == len(keys)
    one = CuckooFilter.from_bytes(one.to_bytes())
    one.remove(keys[:20_000])
    assert one.contains(keys[20_000:]).all() and one.contains(keys[:20_000]).mean() < 0.01
    assert not CuckooFilter.for_keys(10).add(keys)


def without_repeated_lines(texts):
    held = {}
    key = lambda line: k if len(k := line.strip(" \t\n\r\v\f").lower()) >= 10 else None
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            held.setdefault(key(line), set()).add(i)
    kept = lambda i, line: key(line) is None or min(held[key(line)]) == i
    return {i: "\n".join(line for line in (text or "").split("\n") if kept(i, line)) for i, text in texts.items()}


def test_lines_come_and_go(spark, monkeypatch):
    monkeypatch.setattr(lines, "KEYS_PER_SHARD", 20)
    rng = random.Random(6)
    pool = [words(rng, 3) for _ in range(25)] + ["short", "", "  Padded LINE here "]
    texts = {i: "\n".join(rng.choices(pool, k=rng.randrange(6))) for i in range(40)} | {40: None, 41: "padded line HERE"}
    frame = lambda ids: documents(spark, list(texts.values())).where(F.col("doc_id").isin(list(ids)))
    read = lambda df: {row.doc_id: row.text for row in df.collect()}
    index = lines.LineIndex(spark, new_work_dir(spark, "lines"))
    assert read(index.insert(frame(range(20, 42)))) == without_repeated_lines({i: texts[i] for i in range(20, 42)})
    both = without_repeated_lines(texts)
    assert read(index.insert(frame(range(20)))) == {i: both[i] for i in range(20)}
    index = lines.LineIndex(spark, index.folder)
    assert read(index.apply(frame(texts))) == both
    index.delete(frame(range(10)))
    left = {i: texts[i] for i in range(10, 42)}
    assert read(index.apply(frame(left))) == without_repeated_lines(left)
    held = {row.key for row in index.references().collect()}
    assert index._filters().agg(F.sum("held")).first()[0] == len(held)
    nameless = index.insert(frame(range(3)).withColumn("doc_id", F.lit(None).cast("long")).withColumn("lost", F.lit(1)))
    assert {row.lost for row in nameless.collect()} == {1}
    assert Counter(row.text for row in nameless.collect()) == Counter(texts[i] for i in range(3))


def test_simhash_fingerprint_by_definition():
    def slow(text):
        tokens = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
        shingles = [" ".join(tokens[i : i + 3]) for i in range(max(1, len(tokens) - 2))] if tokens else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for text in ODD:
        assert simhash.fingerprint_of(text, 3) == slow(text)


@pytest.mark.parametrize("bits", [2, 4])
def test_simhash_links_equal_all_pairs(spark, bits):
    rng = random.Random(7)
    found = [rng.getrandbits(64) for _ in range(15)]
    for _ in range(150):
        value = rng.choice(found)
        for bit in rng.sample(range(64), rng.randrange(1, 5)):
            value ^= 1 << bit
        found.append(value)
    found = sorted({value - (1 << 63) for value in found})
    group = {value: value for value in found}
    root = lambda v: v if group[v] == v else root(group[v])
    for a in found:
        for b in found:
            if a < b and bin((a ^ b) & (2**64 - 1)).count("1") <= bits and root(a) != root(b):
                group[max(root(a), root(b))] = min(root(a), root(b))
    links = simhash.links(spark.createDataFrame([(value,) for value in found], "fingerprint long"), bits)
    got = {row.node: row.component for row in simhash.connected_components(links).collect()}
    assert {value: got.get(value, value) for value in found} == {value: root(value) for value in found}


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ["a b c d", "A B c  d", None, "", "other words in here"]).withColumn("fingerprint", F.lit(1))
    docs = docs.union(docs.where("doc_id = 0")).union(docs.where("doc_id = 4").withColumn("doc_id", F.lit(None).cast("long")))
    kept = simhash.keep_first(docs, 3, 2)
    assert sorted(row.doc_id for row in kept.collect()) == [0, 2, 4] and kept.columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0), 3, 2).count() == 0


def test_shards_fit_and_only_large_ones_split(spark):
    rng = random.Random(8)
    docs = documents(spark, ["x" * rng.randrange(200) for _ in range(400)] + [None, "", "y" * 3000]).withColumn("shard", F.lit(0))
    rows = sharding.assign_shards(docs, 2000).collect()
    size, together = Counter(), Counter()
    for row in rows:
        for n in range(1, len(row.shard) + 1):
            together[row.shard[:n]] += len(row.text or "")
        size[row.shard] += len(row.text or "")
    assert len(rows) == 403 and {row.shard: row.shard_bytes for row in rows} == dict(size)
    assert all(n <= 2000 or any(row.shard == s and len(row.text or "") == 3000 for row in rows) for s, n in size.items())
    first = min(map(len, size))
    assert all(together[s[:-1]] > 2000 for s in size if len(s) > max(first, 5))
    assert sharding.assign_shards(docs.limit(0), 2000).count() == 0


def test_fingerprints_estimate_and_merge(spark):
    rng = random.Random(9)
    base = words(rng, 3000).split()
    texts = [" ".join(base), " ".join(base[:1500]), " ".join(base[:2000] + words(rng, 1000).split()), *ODD]
    pairs = [(a, b) for a in texts for b in texts[:4]]
    frame = spark.createDataFrame(pairs, "a string, b string").select("*", fingerprints.sketch("a").alias("x"), fingerprints.sketch("b").alias("y"))
    both = fingerprints.sketch(F.concat_ws(" ", "a", F.lit("q q q q q"), "b"))
    got = frame.select("a", "b", fingerprints.resemblance("x", "y").alias("j"), fingerprints.containment("x", "y").alias("c"), fingerprints.distinct_shingles("x").alias("n"), both.alias("z")).collect()
    def shingles(text):
        tokens = (text or "").lower().split()
        return {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))} if tokens else set()
    for row in got:
        a, b = shingles(row.a), shingles(row.b)
        assert row.j == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=0.15)
        assert row.c == pytest.approx(len(a & b) / len(a) if a else 1, abs=0.3)
        assert row.n == pytest.approx(len(a), rel=0.35)
    merged = fingerprints.merge_all(frame.withColumn("g", F.lit(1)), ["g"], "x").first().x
    every = sorted({h for row in frame.collect() for h in row.x})
    assert merged == every[: fingerprints.K]


def test_benchmark_passages_are_found_despite_replaced_words(spark):
    rng = random.Random(10)
    text = lambda n: " ".join(f"{rng.randrange(16**6):06x}" for _ in range(n))
    items = [text(30), text(14), "too short", None]
    changed = items[0].split()
    changed[7] = changed[19] = "other"
    docs = [text(50) + " " + items[0].upper() + ". " + text(9), text(5) + " " + " ".join(changed), items[1], text(80), None, "", items[0][:40], "too short"]
    found = decontamination.overlaps(documents(spark, docs), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(0, 0, 30, 30, 50, 0), (1, 0, 30, 28, 5, 0), (2, 1, 14, 14, 0, 0)]
    clean = decontamination.without_benchmark(documents(spark, docs), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted(row.doc_id for row in clean.collect()) == [3, 4, 5, 6, 7]


@pytest.mark.parametrize(("length", "replaced", "least"), [(13, 2, (13, 0.8)), (15, 3, (13, 0.8)), (20, 4, (13, 0.8)), (25, 5, (13, 0.8)), (10, 3, (10, 0.7)), (14, 4, (10, 0.7))])
def test_a_mask_fits_wherever_words_are_replaced(length, replaced, least):
    item = " ".join(f"word{n}" for n in range(length))
    benchmark = decontamination.Benchmark([{"item_id": 1, "text": item}], *least)
    places = np.array(list(itertools.combinations(range(length), replaced)))
    texts = np.tile(decontamination.word_hashes(item), (len(places), 1))
    np.put_along_axis(texts, places, np.uint64(7), axis=1)
    assert set(range(0, texts.size, length)) <= set(benchmark.hits(texts.ravel())[:, 0].tolist())


def test_the_longest_stretch_with_enough_equal_words_counts():
    rng = random.Random(12)
    item = [f"word{n}" for n in range(40)]
    benchmark = decontamination.Benchmark([{"item_id": 1, "text": " ".join(item)}], 13, 0.8)
    equal = [[True] * 13 + [False, False, True] * 2 + [False] * 21, [True] * 20 + [False, False, True] * 3 + [False] * 11]
    equal += [[rng.random() < share for _ in item] for share in (0.5, 0.7, 0.75, 0.8, 0.9) for _ in range(60)]
    texts = [" ".join(word if same else "other" for word, same in zip(item, row, strict=True)) for row in equal]
    for row, text in zip(equal, texts, strict=True):
        stretches = [(b - a, sum(row[a:b])) for a in range(40) for b in range(a + 13, 41) if row[a] and row[b - 1] and 5 * sum(row[a:b]) >= 4 * (b - a)]
        found = benchmark.search([text])[0]
        assert [(n, same) for _, n, same, _, _ in found] == ([max(stretches)] if stretches else [])
        assert all(start == begin and row[begin] and sum(row[begin : begin + n]) == same for _, n, same, start, begin in found)


def test_rows_with_benchmark_passages_go_with_any_id(spark):
    passage = " ".join(f"word{n}" for n in range(20))
    large = 2**60 + 1
    docs = spark.createDataFrame([(None, passage), (None, "clean"), (large, passage), (large, "clean too")], "doc_id long, text string").coalesce(1)
    docs = docs.withColumn("_id", F.lit(1)).withColumn("_hash", F.lit(2)).withColumn("item_id", F.lit(3))
    items = spark.createDataFrame([(None, passage), (large, passage)], "item_id long, text string")
    found = {(row.doc_id, row.item_id) for row in decontamination.overlaps(docs, items).collect()}
    assert found == {(None, None), (None, large), (large, None), (large, large)}
    clean = decontamination.without_benchmark(docs, items)
    assert {row.text for row in clean.collect()} == {"clean", "clean too"} and clean.columns == docs.columns
    assert decontamination.without_benchmark(docs, items.limit(0)).count() == 4


def test_samples_hold_the_smallest_hashes(spark):
    ids = spark.range(20_000).withColumnRenamed("id", "doc_id")
    every = [row.doc_id for row in ids.orderBy(F.xxhash64("doc_id")).collect()]
    repeated = ids.union(ids.where("doc_id < 50")).union(spark.createDataFrame([(None,)], "doc_id long"))
    assert [row.doc_id for row in smallest_hashes(repeated, "doc_id", 500).collect()] == every[:500]
    assert smallest_hashes(ids.limit(0), "doc_id", 5).count() == 0


def test_chat_reads_back_exactly(spark):
    rng = random.Random(11)
    bits = ["<|im_end|>", "<|im_start|>assistant\n", "<\\|", "<\\\\|", "\\", "\n", "<", "|", "hi ", "<|im_end|>\n", "é漢"]
    turns = [(c, t, rng.choice(["user", "assistant", "system", None, "a b\n<|"]), rng.choice([None, "", "".join(rng.choices(bits, k=6))])) for c in range(60) for t in range(rng.randrange(1, 6))]
    turns.append((None, None, "assistant", "end"))
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(1))
    got = {row.conv_id: row for row in chat.digests(chat.format_conversations(frame)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in {turn[0] for turn in turns}:
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        assert got[conv][1:5] == (len(own), sha("".join(f"{r}\n{t}\n" for r, t in own)), len(learned), sha(learned))


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])


def test_pseudonyms_keep_formats_and_links(spark):
    valid = ["ann.b-7@mail.example.com", "10.0.255.1", "2024-02-29", "31.12.1999", "12/31/1999", "123-45-6789", "+1 (988) 555-2485", "4111 1111 1111 1111", "4111111111111111"]
    other = ["2023-02-29", "300.1.1.1", "4111111111111112", "666-12-3456", "v 2.0", "12345", "ab4111111111111111", "4111111111111111cd", "0.4111111111111111"]
    texts = [f"On {value}, as {value}." for value in valid + other] + [None, ""]
    rows = {row.doc_id: row for row in pseudonyms.pseudonymise(documents(spark, texts).withColumn("n_replaced", F.lit(9)), "secret").collect()}
    new = []
    for i, value in enumerate(valid):
        first, second = rows[i].text.removeprefix("On ").removesuffix(".").split(", as ")
        assert first == second != value and rows[i].n_replaced == 2
        if value != "10.0.255.1":
            assert [c if not c.isalnum() else "" for c in first] == [c if not c.isalnum() else "" for c in value]
        new.append(first)
    assert luhn(new[7]) % 10 == 0 and new[7].replace(" ", "") == new[8]
    assert new[3].split(".") == [new[4].split("/")[1], new[4].split("/")[0], new[4].split("/")[2]]
    assert all(rows[i].text == texts[i] and rows[i].n_replaced == 0 for i in range(len(valid), len(texts)))


def pseudonymised(spark, texts):
    return [row.text for row in pseudonyms.pseudonymise(documents(spark, texts), "secret").orderBy("doc_id").collect()]


def test_cards_beside_other_numbers(spark):
    card = "4111 1111 1111 1111"
    around = ["{} 12/27", "{} 123", "2 {}", "123 456 {}", "{} {} 7", "12 {} 2024 99", "{} 12ab"]
    alone, *beside = pseudonymised(spark, [card] + [row.format(card, card) for row in around])
    assert alone != card and beside == [row.format(alone, alone) for row in around]
    ids = ["12345678-1234-4111-1111-111111111abc", "a1-4111-1111-1111-1111", "4111 1111 1111 1112 123"]
    assert pseudonymised(spark, ids) == ids
    assert pseudonymised(spark, [f"{card} 2024-02-29", "2024-02-29"])[0].startswith(f"{alone} ")


def test_values_of_single_digits_are_replaced(spark):
    alone, beside, card = pseudonymised(spark, ["8.8.8.8", "8.8.8.8 in 2024", "4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1"])
    assert alone != "8.8.8.8" and beside == f"{alone} in 2024" and card != "4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1"


def test_telephone_numbers_of_all_countries(spark):
    digits = lambda text: "".join(c for c in text.replace("(0)", "") if c.isdigit())
    same = [["+1 415-555-0123", "+14155550123", "+1 (415) 555-0123"], ["+49 30 1234567", "+49301234567", "+49 (0)30 1234567"], ["+33 1 23 45 67 89", "+33123456789"], ["+35312345"]]
    for group in same:
        new = pseudonymised(spark, group)
        assert len(set(map(digits, new))) == 1 and digits(new[0]) != digits(group[0]) and new[0][:3] == group[0][:3]
        assert [[c for c in text if not c.isdigit()] for text in new] == [[c for c in text if not c.isdigit()] for text in group]
    national, row = pseudonymised(spark, ["415-555-0123", "+1 415 555 0123 12 2024-02-29"])
    assert digits(row).startswith("1" + digits(national) + "12")
    assert pseudonymised(spark, ["5+12345678", "+1234567"]) == ["5+12345678", "+1234567"]


def test_the_permutation_is_one(spark):
    values = spark.range(17 * 43).select(pseudonyms.permute(F.col("id"), (17, 43), "k", "test").alias("p")).collect()
    assert sorted(row.p for row in values) == list(range(17 * 43))

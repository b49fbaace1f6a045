"""Each corpus operator against a brute-force version on small rows, odd ones included. All texts are made up."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import decontamination, language_model, line_dedup, mixing, quality, sharding, simhash, token_counts, toxicity, vector_search

RNG = random.Random(5)
WORDS = ["".join(RNG.choice("abcdefghij") for _ in range(RNG.randint(2, 7))) for _ in range(300)]


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(n))


LONG = prose(400)
TEXTS = [None, "", "  \t", "one", LONG, LONG, LONG.replace(" ", "  ").upper(), prose(5000), "é ü " + prose(30), *[prose(60) for _ in range(30)]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["a", "b", None][i % 3], "en", len(t or ""), "x") for i, t in enumerate(TEXTS)]
    schema = "doc_id long, text string, source string, lang string, n_chars long, fingerprint string"
    return spark.createDataFrame(rows, schema)


def test_simhash_groups_match_all_pairs(docs):
    got = {r.doc_id: r for r in simhash.simhash_groups(docs).collect()}
    prints = {}
    for i, t in enumerate(TEXTS):
        hashes = simhash.shingle_hashes(t, 4)
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    assert {i: r.fingerprint % (1 << 64) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == group


@pytest.mark.parametrize("radius", [3, 4])
def test_links_join_all_fingerprints_within_the_radius(spark, radius):
    base = RNG.getrandbits(64)
    values = {base, *(base ^ sum(1 << b for b in RNG.sample(range(64), n)) for n in (1, 2, 3, 4, 5) for _ in range(8))}
    signed = [(simhash.signed(v),) for v in values]
    links = {(r[0], r[1]) for r in simhash.neighbour_links(spark.createDataFrame(signed, "fingerprint long"), radius).collect()}
    near = [(a, b) for (a,) in signed for (b,) in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= radius]

    def parts(edges):
        label = {v: v for (v,) in signed}
        for _ in signed:
            for a, b in edges:
                label[a] = label[b] = min(label[a], label[b])
        return label

    assert parts(links) == parts(near)


def test_mix_meets_capped_targets(docs):
    rows = mixing.with_copies(docs).select("source", "mix.*").collect()
    size = sum(r.size for r in rows)
    targets = {r.source: (r.target, r.source_size) for r in rows}
    assert math.isclose(sum(t for t, _ in targets.values()), size)
    assert all(t <= 3 * s + 1e-6 for t, s in targets.values())
    for source, (target, _) in targets.items():
        taken = sum(r.size * r.copies for r in rows if r.source == source)
        assert abs(taken - target) <= max(r.size for r in rows if r.source == source)
    assert mixing.mixed(docs).columns == docs.columns


def test_shards_are_even_keep_copies_together_and_have_gapless_slots(spark):
    texts = [prose(RNG.randrange(5, 60)) for _ in range(3000)]
    copied = [(prose(400), 1), (prose(200), 40), (texts[0], 30), (None, 9), ("", 9)]
    rows = [(t, f"https://example.org/{RNG.randrange(7)}") for t in texts] + [(t, RNG.choice(["a", None])) for t, n in copied for _ in range(n)]
    docs = spark.createDataFrame([(i, t, s, "en", float("nan" if i % 50 == 0 else i), "x") for i, (t, s) in enumerate(rows)], "doc_id long, text string, source string, lang string, n_chars double, shard string")
    for options in ({"shards": 4}, {"target_bytes": 120_000}, {"shards": 5, "dimensions": ("source",)}):
        got = sharding.kd_shards(docs, **options)
        assert got.columns == ["doc_id", "text", "source", "lang", "n_chars", "shard", "slot"]
        size, places, where = Counter(), {}, {}
        got = got.collect()
        assert sorted(r.doc_id for r in got) == list(range(len(rows)))
        for r in got:
            size[r.shard] += len((r.text or "").encode()) + 1
            places.setdefault(r.shard, []).append(r.slot)
            assert where.setdefault(r.text or "", r.shard) == r.shard
        assert sorted(size) == list(range(options.get("shards") or round(size.total() / 120_000)))
        assert max(size.values()) - min(size.values()) < 0.02 * size.total() / len(size)
        assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())


def test_a_text_larger_than_a_shard_has_its_own(spark):
    rows = [(i, "x " * 500, "a", "en", 1) for i in range(60)] + [(100 + i, prose(20), "a", "en", i) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    held = {}
    for r in sharding.kd_shards(docs, 3).collect():
        held.setdefault(r.shard, []).append(r)
    assert [len(h) for k, h in sorted(held.items())][2] == 60 and {r.text for r in held[2]} == {"x " * 500}
    assert abs(sum(len(r.text) for r in held[0]) - sum(len(r.text) for r in held[1])) < 600
    assert sharding.kd_shards(docs.limit(0), 3).count() == 0
    assert {(r.shard, r.slot) for r in sharding.kd_shards(docs.limit(1), 3).collect()} <= {(k, 0) for k in range(3)}


def test_language_model_base_is_exact_and_slices_agree(docs):
    texts = docs.select(F.col("doc_id").alias("id"), (F.col("doc_id") % 5 == 0).alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    whole = language_model.train(texts.where("NOT held_out"), part_bytes=4000)
    cut = language_model.train(texts.where("NOT held_out"), part_bytes=4000, slice_bytes=5000)
    assert len(whole.ranges) == 1 and len(cut.ranges) > 2
    a, b = ({r.id: r for r in language_model.score_texts(m, texts).collect()} for m in (whole, cut))
    tokens = {i: [w for w in (t or "").encode().lower().split()] + [None] for i, t in enumerate(TEXTS)}
    seen = [w for i, ws in tokens.items() if i % 5 for w in ws]
    n, v = len(seen), len(set(seen))
    for i, ws in tokens.items():
        assert math.isclose(a[i].base_score, sum(math.log10((seen.count(w) + 1) / (n + v + 1)) for w in ws))
        assert math.isclose(a[i].score, b[i].score) and a[i].n_known == sum(w in seen for w in ws)
    assert a[5].score > a[5].base_score  # held out, but a copy of a text learned from

    pairs, words = Counter(), Counter(seen)
    for i, ws in tokens.items():
        pairs.update(zip([None, *ws], ws) if i % 5 else ())
    levels = language_model.LEVELS

    def score(ws, weight, own=0):
        total = 0.0
        for before, w in zip([None, *ws], ws):
            context, pair = words[before] - own, max(0, levels[levels <= pairs[before, w]].max(initial=0) - own)
            share = weight[int(math.log2(context))] if context else 0
            total += math.log10(share * min(pair, context) / max(context, 1) + (1 - share) * (words[w] - own + 1) / (n + v + 1))
        return total

    # A false positive of the filter can only make a pair likelier.
    exact = {i: score(ws, whole.weight) for i, ws in tokens.items()}
    assert all(a[i].score >= exact[i] - 1e-6 for i in tokens) and math.isclose(sum(r.score for r in a.values()), sum(exact.values()), rel_tol=0.01)
    fitted = sum(score(ws, whole.weight, 1) for i, ws in tokens.items() if i % 5)
    for other in (0.1, 0.5, 0.9):  # the weights are fitted on counts that hold a few false positives
        assert fitted > 1.0002 * sum(score(ws, [other] * 64, 1) for i, ws in tokens.items() if i % 5)


def test_token_counts_are_greedy(docs):
    vocabulary = [bytes([b]) for b in range(256)] + [w.encode()[:4] for w in WORDS] + [b" " + w.encode() for w in WORDS[:100]]
    held = set(vocabulary)

    def greedy(word: bytes) -> int:
        n = 0
        while word:
            word = word[max(k for k in range(1, len(word) + 1) if word[:k] in held) :]
            n += 1
        return n

    got = {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, vocabulary).collect()}
    assert got == {i: sum(greedy(b" " + w) for w in (t or "").encode().split()) for i, t in enumerate(TEXTS)}


def test_edited_benchmark_items_are_found(spark, docs):
    item = prose(40).split()
    edited = item[:10] + ["changed"] + item[11:25] + item[26:]
    leaks = spark.createDataFrame([(100, prose(50) + " " + " ".join(edited) + " " + prose(50)), (101, " ".join(item))], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "")], "item_id long, text string")
    found = {r.doc_id: r.score for r in decontamination.contaminated(docs.select("doc_id", "text").unionByName(leaks), items).collect()}
    assert set(found) == {100, 101} and found[101] == 1.0 and 0.9 < found[100] < 1.0


def test_very_long_items_and_equal_passages(spark):
    item, short = prose(20_000), prose(30)
    docs = spark.createDataFrame([(1, f"{prose(50)} {item}"), (2, f"{short} {prose(500)} {short}"), (3, prose(300))], "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, short), (2, short)], "item_id long, text string")
    found = decontamination.contaminated(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.score) for r in found} == {(1, 1, 1.0), (2, 2, 1.0)}
    assert [r.start for r in found if r.doc_id == 2] == [0]


def test_copies_in_capitals_are_found_whole(spark):
    item = "el niño comió además un plátano según explicó ayer la señora núñez"
    docs = spark.createDataFrame([(1, item.upper()), (2, item.title())], "doc_id long, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {r.doc_id: r.score for r in found} == {1: 1.0, 2: 1.0}


def test_copies_with_up_to_a_quarter_of_their_words_changed_are_found(spark):
    rng = random.Random(4)
    items = [[rng.choice(WORDS) for _ in range(rng.randint(20, 50))] for _ in range(60)]
    rows, wanted = [], set()
    for i, item in enumerate(items):
        for share in (0.1, 0.15, 0.2, 0.25):
            while True:
                edited = list(item)
                for k in rng.sample(range(len(item)), round(len(item) * share)):
                    edited[k] = "changed"
                if any("changed" not in edited[k : k + 3] for k in range(len(item) - 2)):
                    break
            wanted.add((len(rows), i))
            rows.append((len(rows), " ".join([*rng.choices(WORDS, k=30), *edited, *rng.choices(WORDS, k=30)])))
    rows += [(len(rows) + i, " ".join(item)) for i, item in enumerate(items)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert wanted <= {(r.doc_id, r.item_id) for r in found}


def test_later_repeated_runs_are_deleted(spark):
    run = "\n".join(prose(12) for _ in range(10))
    own = [prose(30) for _ in range(4)]
    rows = [(1, f"{own[0]}\n{run}\n{own[1]}"), (2, f"{own[2]}\n{run}\n{own[3]}"), (3, None), (4, ""), (5, own[2])]
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: f"{own[2]}\n{own[3]}", 3: None, 4: "", 5: own[2]}


def test_every_run_of_fifty_words_is_found(spark):
    rng = random.Random(8)
    pool = [prose(rng.randint(3, 30)) for _ in range(12)] + ["", " "]
    passages = [[rng.choice(pool) for _ in range(rng.randint(2, 6))] for _ in range(8)]
    texts = [[line for _ in range(4) for line in (rng.choice(passages) if rng.random() < 0.6 else [prose(rng.randint(0, 20))])] for _ in range(40)]
    rows = [(i, "\n".join(t)) for i, t in enumerate(texts)]
    got = {(r.doc, r.at) for r in line_dedup.repeated_lines(line_dedup.hashed_lines(spark.createDataFrame(rows, "doc_id long, text string")), 50).collect()}
    places = [(d, i) for d, t in enumerate(texts) for i in range(len(t))]
    wanted = set()
    for d, i in places:
        for e, j in places:
            if (e, j) >= (d, i):
                break
            n = words = 0
            while i + n < len(texts[d]) and j + n < len(texts[e]) and texts[d][i + n] == texts[e][j + n]:
                words += len(texts[d][i + n].split())
                n += 1
            if words >= 50:
                wanted |= {(d, i + k) for k in range(n)}
    assert wanted and got == wanted


def test_a_run_is_deleted_whole_when_its_start_occurs_earlier_with_another_end(spark):
    long, end = prose(200), prose(5)
    rows = [(1, f"{long}\n{prose(5)}"), (2, f"{long}\n{end}"), (3, f"{long}\n{end}")]
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: end, 3: ""}


def test_the_search_stops_early_and_finds_most_neighbours():
    rng = np.random.default_rng(6)
    x = rng.standard_normal((40, 48))[rng.integers(0, 40, 6000)] + 0.8 * rng.standard_normal((6000, 48))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    tree = vector_search.grow(x, 1.0, 30)
    points, ids = tree.project(x, False), np.arange(len(x))
    leaf = tree.distances(points).argmin(axis=1)
    assert len(set(leaf)) == 30
    hits = read = 0
    for q in range(0, 6000, 60):
        asked = tree.project(x[q : q + 1], True)
        found, score = ids[:0], np.zeros(0)
        for at in np.argsort(tree.distances(asked)[0], kind="stable"):
            held = np.flatnonzero(leaf == at)
            least = score[-1] if len(score) == 10 else -np.inf
            more, values, n = vector_search.search(tree, x[q], q, least, held, x[held], ((points[held] - asked) ** 2).sum(axis=1), 10)
            found, score, read = np.append(found, more), np.append(score, values), read + n
            best = np.lexsort((found, -score))[:10]
            found, score = found[best], score[best]
        every = np.where(ids == q, -np.inf, x @ x[q])
        hits += len(set(found) & set(np.argsort(-every)[:10]))
    assert hits >= 0.9 * 1000 and read <= 0.6 * 100 * len(x)


@pytest.mark.parametrize("leaf_rows", [4096, 40])
def test_nearest_vectors_match_brute_force(spark, leaf_rows):
    x = np.random.default_rng(2).standard_normal((600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, x[0].tolist())]
    got = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 10, leaf_rows=leaf_rows).collect()
    every = np.vstack([x, x[:1]])
    ids = np.array([*range(600), 603])
    hits = 0
    for q in range(0, 600, 20):
        score = every @ x[q]
        best = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:10]
        hits += len({int(ids[i]) for i in best} & {r.vec_id for r in got if r.query_id == q})
    assert hits >= 0.9 * 300 and {r.query_id for r in got} == set(range(0, 600, 20))


def test_a_leaf_meets_its_queries_once_however_its_vectors_are_dealt(spark):
    x = np.random.default_rng(4).standard_normal((600, 16))
    x[300:] = x[7]
    tree, parts = vector_search.grow(x, 10.0, 1), np.array([1])
    rows = spark.createDataFrame([(i, v.tolist(), float("-inf")) for i, v in enumerate(x)], "vec_id long, vector array<double>, least double").repartition(12)
    index, asking = (vector_search.packed(some, tree, parts, query) for some, query in ((rows, False), (rows.where("vec_id IN (7, 8)"), True)))
    found = vector_search.best_in_leaves(asking, index, tree, 10, 1).collect()
    assert len(found) == 20
    assert {r.vec_id for r in found if r.query_id == 7} == set(range(300, 310))
    score = np.einsum("ij,j->i", x, x[8])
    assert {r.vec_id for r in found if r.query_id == 8} == set([i for i in np.lexsort((np.arange(600), -score)) if i != 8][:10])


def test_network_gradients_match_differences():
    net = toxicity.Network.fresh(3)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    rng = np.random.default_rng(0)
    ids, label = rng.integers(1, 50, (4, 6, 4)), np.array([0, 1, 1, 0])

    def loss() -> float:
        odds = net.forward(ids)[0]
        return float(np.mean(np.log1p(np.exp(odds)) - label * odds))

    for name, gradient in net.gradients(ids, label).items():
        at = np.unravel_index(np.argmax(np.abs(gradient)), gradient.shape)
        kept, values = net.p[name][at], []
        for step in (0.01, -0.01):
            net.p[name][at] = kept + step
            values.append(loss())
        net.p[name][at] = kept
        assert math.isclose(gradient[at], (values[0] - values[1]) / 0.02, rel_tol=0.02, abs_tol=1e-5)


def test_toxic_words_are_learned_from_their_letters(spark):
    rng = random.Random(1)  # the "insults" are invented stems with random endings
    texts = [" ".join(rng.choice(WORDS) for _ in range(60)) for _ in range(600)]
    label = [int(i % 3 == 0) for i in range(600)]
    texts = [f"{t} zzqk{rng.choice(WORDS)} {prose(20)}" if y else t for t, y in zip(texts, label)]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate([*texts, None, ""])], "doc_id long, text string, toxicity double")
    labels = spark.createDataFrame(list(enumerate([*label, 0, 0])), "doc_id long, toxic int")
    net = toxicity.train(docs, labels, F.col("doc_id") % 4 != 1)
    scores = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(docs, net).where("doc_id % 4 = 1 OR doc_id >= 600").collect()}
    assert np.mean([(scores[i] > 0.5) == label[i] for i in scores if i < 600]) > 0.9 and max(scores[600], scores[601]) < 0.5
    kept = toxicity.without_toxic(docs, net)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.where("doc_id % 4 = 1").collect()} == {i for i, s in scores.items() if s < 0.5 and i % 4 == 1}


@pytest.mark.parametrize("kinds", [(), (0,), (1,)])
def test_labels_of_one_kind_give_all_texts_that_kind(docs, spark, kinds):
    labels = spark.createDataFrame([(i, k) for i in range(20) for k in kinds], "doc_id long, toxic int")
    scores = [r.toxicity for r in toxicity.with_toxicity(docs, toxicity.train(docs, labels, F.lit(True))).collect()]
    assert len(scores) == len(TEXTS) and all((s > 0.5) == (kinds == (1,)) for s in scores)


def test_quality_blames_texts_that_break_rules(spark):
    bad = [" ".join(w + "$$$" for w in prose(60).split()) for _ in range(30)]
    rows = list(enumerate([prose(80) for _ in range(170)] + bad + [None]))
    got = {r.doc_id: r.keep for r in quality.quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(got[i] for i in range(170)) > 165 and sum(got[i] for i in range(170, 201)) < 3


def test_empty_tables(docs):
    none = docs.where("false")
    for result in (simhash.simhash_groups(none), mixing.mixed(none), sharding.kd_shards(none, 4), line_dedup.without_repeated_lines(none), quality.quality(none),
                   language_model.held_out_scores(none, F.lit(False)), decontamination.contaminated(none, none.select(F.col("doc_id").alias("item_id"), "text"))):
        assert result.count() == 0

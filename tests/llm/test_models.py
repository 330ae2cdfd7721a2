"""Outliers, quality, toxicity and the language model."""

import collections
import math
import random

import numpy as np
from pyspark.sql import functions as F

from loglake.llm import katz, outliers, quality, toxicity


def test_factorisation_machine_sums_all_pairs():
    x = quality.featurise(["one two two", None, "THREE ### four"])
    model = quality.FactorisationMachine(quality.N_FEATURES)
    for i, p in enumerate(model.probability(x)):
        index, value = (a[x.first[i] : x.first[i + 1]] for a in (x.index, x.value))
        own = model.weights[index]
        score = own[:, 0] @ value
        for a in range(len(index)):
            for b in range(a):
                score += own[a, 1:] @ own[b, 1:] * value[a] * value[b]
        assert math.isclose(p, 1 / (1 + math.exp(-score)), rel_tol=1e-4)


def test_kernel_weights_equal_explicit_kernel():
    words = [b"idiot", b"id1iot", b"clown", b"a", b""]
    machine = toxicity.NystromMachine(words[:3])
    features = []
    for w in words:
        own = collections.Counter()
        strings = toxicity.Strings.of([w])
        for _, codes, weight in strings.subsequences():
            for c in codes.tolist():
                own[c] += weight
        features.append((own, strings.norm[0]))
    want = [[sum(a[c] * b[c] for c in a) / (n * m) for b, m in features[:3]] for a, n in features]
    assert np.allclose(machine.kernel(toxicity.Strings.of(words)), want, atol=1e-5)


def _documents(spark, label):
    """Made-up texts: toxic ones hold an insult, bad ones are shouted symbols."""
    rng = random.Random(9)
    syllables = ["ba", "ne", "ti", "lo", "ru", "sen", "mar", "vi"]
    rows = []
    for i in range(400):
        words = ["".join(rng.choices(syllables, k=rng.randrange(1, 5))) for _ in range(40)]
        hit = i % 3 == 0
        if hit and label == "toxic":
            words[rng.randrange(40)] = rng.choice(["blockhead", "nitwit", "halfwit"])
        elif hit:
            words = [w.upper() + "###" for w in words]
        rows.append((i, " ".join(words), int(hit)))
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_toxicity_on_held_out_texts(spark, odd_docs, no_docs):
    docs = _documents(spark, "toxic")
    model = toxicity.fit_toxicity(docs.where("doc_id < 300"))
    scores = toxicity.score_toxicity(docs.where("doc_id >= 300"), model).join(docs.select("doc_id", "label"), "doc_id")
    assert scores.where((F.col("score") >= 0.3) == (F.col("label") == 1)).count() >= 98
    assert model.probability(["ba ne nit-wit lo"])[0] > model.probability(["ba ne tilo lo"])[0]
    assert toxicity.drop_toxic(odd_docs, model).columns == odd_docs.columns
    assert toxicity.score_toxicity(odd_docs, model).count() == odd_docs.count()
    blank = toxicity.fit_toxicity(no_docs.selectExpr("doc_id", "text", "slot label"))
    assert toxicity.drop_toxic(odd_docs, blank).count() == odd_docs.count()


def test_insults_with_a_character_after_every_letter(spark):
    """The insults are spelled so for the test."""
    model = toxicity.fit_toxicity(_documents(spark, "toxic"))
    for word in ["nitwit", "halfwit"]:
        texts = [f"ba ne {x} lo" for x in [word, ".".join(word), " ".join(word), "-".join(word.upper()), "1".join(word)]]
        assert model.probability(texts).min() > 0.3
    assert model.probability(["ba ne t i l o lo", "", None]).max() < 0.3
    data, starts, ends, text = toxicity.spelled_words(["a b", "c d é, f gh i", None, "x.y.z"])
    assert [data[a:b].tobytes().decode() for a, b in zip(starts, ends, strict=True)] == ["cdéf", "xyz"] and text.tolist() == [1, 3]
    whole, gaps = ({int(c) for _, codes, _ in toxicity.Strings.of([w]).subsequences() for c in codes} for w in (b"idio", b"ixdxixo"))
    letters = sum((b - ord("a")) << 5 * (3 - i) for i, b in enumerate(b"idio"))
    assert letters in whole and letters in gaps


def test_quality_on_held_out_texts(spark, odd_docs, no_docs):
    docs = _documents(spark, "quality")
    model = quality.fit_quality(docs.where("doc_id < 300"))
    scores = quality.score_quality(docs.where("doc_id >= 300"), model).join(docs.select("doc_id", "label"), "doc_id")
    assert scores.where((F.col("score") >= 0.5) == (F.col("label") == 1)).count() == 100
    assert quality.score_quality(odd_docs, model).count() == odd_docs.count()
    assert quality.keep_good(no_docs, quality.fit_quality(no_docs.selectExpr("doc_id", "text", "slot label"))).count() == 0


def test_outliers(spark, odd_docs, no_docs):
    rng = random.Random(1)
    rows = [(i, " ".join(f"w{rng.randrange(300)}" for _ in range(rng.randrange(80, 200))), "en", None) for i in range(300)]
    rows += [(1000, " ".join(f"{i}x###" for i in range(100)), "en", None), (1001, "a b c " * 50, "en", None)]
    judged = {r.doc_id: r for r in outliers.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(judged[i].kept for i in range(300))
    assert not judged[1000].base_failed and not judged[1000].kept
    assert judged[1001].base_failed and judged[1001].n_repeat_words == 150
    got = outliers.judge(odd_docs)
    assert got.count() == odd_docs.count() and got.where("kept is null").count() == 0
    assert outliers.judge(no_docs).count() == 0


def test_outliers_equal_a_search_from_many_starts(spark):
    """Peers of two kinds, where the estimate could settle on the wrong one, and odd ones."""
    rng = random.Random(5)
    rows = []
    for i in range(400):
        usual = i % 10 < 8
        size, pool = (rng.randrange(80, 200), 300) if usual else (rng.randrange(1500, 2500), 900)
        words = [f"{'w' if usual else 'longer'}{rng.randrange(pool)}" for _ in range(size)]
        rows.append((i, " ".join(words) + (" ###" * rng.randrange(60, 90) if i % 50 == 9 else ""), "en", "web"))
    judged = outliers.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    judged = [r for r in judged if not r.base_failed]
    n = [np.array([r[c] for r in judged], float) for c in outliers.COUNTS]
    x = np.stack([np.log(n[0]), np.log(n[1] / n[0]), np.log(n[5] / n[0]), np.log1p(n[2] / n[0]), (n[3] / n[0]) ** 0.5, (n[4] / n[0]) ** 0.5], 1)
    least = np.array(list(outliers.STATISTICS.values())) ** 2
    draw, half, best = np.random.default_rng(1), int(0.75 * len(x)) + 1, (np.inf, None)
    for _ in range(60):
        near = draw.choice(len(x), 12, replace=False)
        for _ in range(60):
            cov = np.cov(x[near].T, bias=True) * 0.75 / outliers.chi_square_share(outliers.chi_square_quantile(0.75, 6), 8)
            cov += np.diag(0.1 * least)
            wide = cov + np.diag(np.maximum(least - np.diag(cov), 0))
            off = x - x[near].mean(0)
            search, judge = (np.einsum("ni,ij,nj->n", off, np.linalg.inv(m), off) for m in (cov, wide))
            if len(near) == half:
                best = min(best, (np.linalg.slogdet(cov)[1], judge.tolist()))
            near = np.argsort(search)[:half]
    limit = outliers.chi_square_quantile(1 - 1e-7, 6)
    assert [r.kept for r in judged] == [d <= limit for d in best[1]]
    assert np.allclose([r.distance for r in judged], best[1], rtol=0.02, atol=0.02)


def test_katz_probabilities(spark, odd_docs, no_docs):
    rng = random.Random(8)
    rows = [(i, " ".join(f"w{min(int(rng.expovariate(0.2)), 60)}" for _ in range(30)), i % 5 == 1) for i in range(200)]
    docs = spark.createDataFrame([*rows, (200, None, False)], "doc_id long, text string, held_out boolean")
    texts = [(i, (t or "").split(), h) for i, t, h in [*rows, (200, None, False)]]
    pairs = collections.Counter(p for _, w, h in texts if not h for p in zip(["<"] + w, w + [">"], strict=True))
    words = collections.Counter(x for _, w, h in texts if not h for x in [*w, ">"])
    total, contexts = sum(words.values()), collections.Counter(words)
    contexts["<"] = words[">"]
    keep, keep2 = (katz.good_turing(collections.Counter(c.values())) for c in (words, pairs))
    own = {w: keep[min(n, 6)] * n / total for w, n in words.items()}
    unseen = 1 - sum(own.values())
    after = collections.defaultdict(dict)
    for (v, w), n in pairs.items():
        after[v][w] = keep2[min(n, 6)] * n / contexts[v]

    def probability(v, w):
        if w in after.get(v, {}):
            return after[v][w]
        weight = (1 - sum(after[v].values())) / (1 - sum(own[x] for x in after[v])) if v in after else 1
        return weight * own.get(w, unseen)

    for v in ["<", "w0", "w59"]:
        assert math.isclose(sum(probability(v, w) for w in words) + probability(v, "new"), 1, abs_tol=1e-9)
    for bucket_words in (1000, 40):  # the smaller one makes many bigrams too frequent for a bucket
        got = {r.doc_id: r for r in katz.score_texts(docs, bucket_words=bucket_words).collect()}
        for i, w, h in texts:
            want = sum(math.log10(probability(v, x)) for v, x in zip(["<"] + w, w + [">"], strict=True))
            assert math.isclose(got[i].score, want, rel_tol=1e-5) and got[i].held_out == h
            assert got[i].n_tokens == len(w) + 1 and got[i].train_tokens == total
    folds = [F.lit(False), F.lit(True), F.col("doc_id") == 5]
    for fold in folds:
        assert katz.score_texts(odd_docs.withColumn("held_out", F.coalesce(fold, F.lit(False)))).count() == odd_docs.count()
    assert katz.score_texts(no_docs.withColumn("held_out", F.lit(False))).count() == 0


def test_no_bucket_holds_all_of_a_frequent_bigram(spark, monkeypatch):
    rows = [(i, "the the the " * 20 + f"a{i} b{i} a{i} b{i}", i % 5 == 1) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    kept = {}

    def stored(df, job):
        kept[job] = df.localCheckpoint()
        return kept[job]

    monkeypatch.setattr(katz, "stored", stored)
    sent = []
    send = katz._send
    monkeypatch.setattr(katz, "_send", lambda *given: sent.append(send(*given)) or sent[-1])
    katz.score_texts(docs, bucket_words=400).count()
    entries = collections.Counter()
    for row in docs.mapInArrow(sent[0], katz._BLOCKS).where("kind = 'bigrams'").collect():
        entries[row.place] += len(katz._unpack(bytes(row.block))[1])
    assert max(entries.values()) < 400 and sum(entries.values()) <= 300 * 6

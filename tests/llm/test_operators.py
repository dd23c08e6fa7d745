"""Corpus operators against brute force, exact round trips and held-out rows. All texts are made up."""

from __future__ import annotations

import math
import os
import random
import tempfile
import time
from glob import glob
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barsmith.llm import (
    decontaminate,
    fingerprints,
    languages,
    mixing,
    near_duplicates,
    quality,
    queries,
    scale,
    shards,
    tokens,
    toxicity,
    urls,
)

SCHEMA = "doc_id long, text string, lang string, source string, size long, shard string"
SYLLABLES = "ka lo mi ren tu sho vek pa dri un el for gas hin".split()


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Plain, copied, empty, null, repeated and long texts, with columns named like results."""
    rng = random.Random(3)
    base = [" ".join(words(rng, rng.randint(30, 120))) for _ in range(60)]
    near = [t.rsplit(" ", 1)[0] + " changed" for t in base[:20]]
    texts = [*base, *near, *base[:10], "", None, "Hi", " \n\t ", "a\nb\n\nc", " ".join(words(rng, 20_000))]
    rows = [(i * 3, t, "xx", f"s{i % 4}" if i % 9 else None, -1, "old") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, base[0], None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_prefix_counts_equal_the_encoding_of_every_prefix(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["it's we'll go", "a \n\n  b ", "x<|endoftext|> y<|endof", "naïve 日本 ½ 12", "!" * 40, "", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_file(file)
    for row in tokens.prefix_token_counts(frame, file).collect():
        text = texts[row["doc_id"]] or ""
        expected = [len(library.encode(text[:k], add_special_tokens=False).ids) for k in range(1, len(text) + 1)]
        assert row["prefix_tokens"] == expected and row["n_bytes"] == len(text.encode())
    counted = tokens.prefix_token_counts(frame, file).where("doc_id = 0")
    cut = counted.select(tokens.longest_prefix(F.col("prefix_tokens"), 3), tokens.tokens_in_prefix(F.col("prefix_tokens"), F.lit(4))).first()
    assert len(library.encode(texts[0][: cut[0]]).ids) <= 3 and cut[1] == len(library.encode(texts[0][:4]).ids)


def test_shards_are_even_whole_and_gapless(docs, empty):
    out = shards.pack_shards(docs.where("length(text) < 2000 or text is null"), 4)
    rows = out.collect()
    assert len(rows) == docs.where("length(text) < 2000 or text is null").count()
    groups, slots, total = {}, {}, {}
    for r in rows:
        groups.setdefault((r["text_crc32"], r["size"]), set()).add(r["shard"])
        slots.setdefault(r["shard"], []).append(r["slot"])
        total[r["shard"]] = total.get(r["shard"], 0) + r["size"]
    assert all(len(g) == 1 for g in groups.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(total.values()) - min(total.values()) < 0.05 * sum(total.values())
    assert shards.pack_shards(empty, 4).count() == 0


def test_best_fit_takes_the_tightest_shard():
    sizes = [random.Random(1).randint(1, 60) for _ in range(300)]
    rooms, expected = [], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fits = [(room, s) for s, room in enumerate(rooms) if room >= sizes[i]]
        if not fits:
            rooms.append(100)
            fits = [(100, len(rooms) - 1)]
        expected[i] = min(fits)[1]
        rooms[expected[i]] -= sizes[i]
    assert shards.best_fit_decreasing(sizes, 100) == expected


def test_mix_meets_its_targets(docs, empty):
    cycle = (mixing.Schedule(1, -0.5), mixing.Schedule(2), mixing.Schedule(3, 0.5))
    rows = mixing.curriculum(docs.where("size(split(text, ' ')) < 1000"), cycle=cycle).collect()
    taken, target = {}, {}
    for r in rows:
        assert len(r["positions"]) <= 3 and all(0 <= p <= 1 for p in r["positions"])
        taken[r["source"]] = taken.get(r["source"], 0) + len(r["positions"]) * r["size"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)  # half the longest text
    assert mixing.curriculum(empty).count() == 0 and mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.capped_targets({1: 10, 2: 90}, {1: 9, 2: 1}, 100, 3) == {1: 30.0, 2: 70.0}


def test_near_duplicates_equal_brute_force(docs, empty):
    rows = [r for r in docs.select("doc_id", "text").collect() if r["doc_id"] is not None]
    sets = {}
    for r in rows:
        w = (r["text"] or "").lower().split()
        sets[r["doc_id"]] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    found = near_duplicates.near_duplicates(docs).where("doc_id is not null").collect()
    assert {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in found} == {i: (find(i), len(s)) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_repeated_rows_and_rows_without_a_key_count_once(spark):
    rng = random.Random(17)
    texts = [" ".join(words(rng, 60)) for _ in range(12)]
    rows = [(i, t, "s") for i, t in enumerate(texts[:10])] + [(3, texts[3], "s")] * 4
    rows += [(None, t, "s") for t in (texts[5], texts[10], texts[10], texts[11])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    shown = mixing.mixed_documents(frame).collect()  # one source and its full size: every row once
    assert sorted(map(str, shown)) == sorted(map(str, frame.collect()))
    kept = near_duplicates.without_near_duplicates(frame).collect()
    expected = [*enumerate(texts[:10]), (None, texts[10]), (None, texts[11])]
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in kept))) == sorted(map(str, expected))


def test_no_link_is_lost_among_many_texts_of_one_template(spark):
    template, rows = words(random.Random(21), 8 * 13 * 6 + 4), []
    for a, b, c in product(range(0, 12, 2), range(13), range(4)):
        # Curves meet in two places at most: texts that share both changes there are 0.82 alike, others below 0.8.
        for x, y in ((a, b), (a + 1, b - 1)):
            text = template.copy()
            for k in range(8):
                text[6 * (13 * k + (x * k * k + y * k + c) % 13) + 4] = f"both{len(rows) // 2}" if k < 2 else f"own{len(rows)}"
            rows.append((len(rows), " ".join(text)))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.split() for _, t in rows)]
    links = {(a, b) for a, b in combinations(range(len(sets)), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert links == {(i, i + 1) for i in range(0, len(rows), 2)}
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 2 for i in range(len(rows))}


def test_linked_groups_become_one_with_all_their_texts(spark, monkeypatch):
    texts = [words(random.Random(i), 60) for i in range(5)]
    rows = [(i, " ".join(texts[i // 2][: 60 - i % 2])) for i in range(10)]  # groups 0, 2, 4, 6 and 8
    found = spark.createDataFrame([(4, 6), (2, 6)], "a long, b long")
    monkeypatch.setattr(near_duplicates, "links_between_groups", lambda *_: found)
    shown = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in shown} == dict(enumerate([0, 0, 2, 2, 2, 2, 2, 2, 8, 8]))


def test_settled_rows_leave_no_shuffle_files(spark):
    def files() -> set[str]:
        return set(glob(f"{os.environ.get('SPARK_LOCAL_DIRS') or tempfile.gettempdir()}/blockmgr-*/*/shuffle_*"))

    plain, source = (spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count() for _ in range(2))
    before = files()
    plain.collect()
    assert files() - before  # they are where this test looks for them
    before = files()
    rows = scale.settled(source)
    until = time.monotonic() + 10
    while files() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not files() - before
    assert rows.count() == source.count() == 7
    assert spark.conf.get(scale.SHUFFLE_CLEANUP) == "false"


def test_leaks_are_found_inside_long_texts(spark, docs, empty):
    rng = random.Random(8)
    item = " ".join(words(rng, 30))
    texts = [" ".join([*words(rng, 3000), f'"{item.upper()}!"', *words(rng, 3000)]), item[: len(item) // 2], " ".join(words(rng, 500)), None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    leaks = [(r["doc_id"], r["item_id"], r["containment"]) for r in decontaminate.find_leaks(frame, benchmark).collect()]
    assert leaks == [(0, 7, 1.0)]
    assert decontaminate.without_leaks(docs, benchmark).count() == docs.count()
    assert decontaminate.find_leaks(empty, benchmark).count() == 0 == decontaminate.find_leaks(frame, benchmark.limit(0)).count()


@pytest.mark.parametrize("small", [0, 10])
def test_leaks_go_however_many_there_are(spark, monkeypatch, small):
    monkeypatch.setattr(decontaminate, "SMALL_KEYS", small)
    item = " ".join(words(random.Random(1), 12))
    rows = [(1, f"so {item} it is", "a"), (2, "clean", "b"), (None, item, "c"), (4, item, "d"), (2, "clean", "b")]
    kept = decontaminate.without_leaks(spark.createDataFrame(rows, "doc_id long, text string, item_id string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    if small:  # planned so before any text moves
        assert "BroadcastHashJoin" in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["item_id"] for r in kept.collect()) == ["b", "b", "c"]


def test_leaks_equal_brute_force(spark):
    rng = random.Random(12)
    phrase = words(rng, 9)  # opens every second item and stands in every third text
    items = [[*(phrase if i % 2 else []), *words(rng, rng.choice([2, 5, 8, 20, 50]))] for i in range(40)]
    items += [phrase, phrase[:6], ["yes"], items[3]]
    texts = [["yes"], ["yes", "indeed"], items[0], []]
    for i in range(120):
        part = list(rng.choice(items))
        for _ in range(rng.randint(0, 2)):
            part[rng.randrange(len(part))] = "changed"
        texts.append([*words(rng, rng.randint(0, 60)), *part, *words(rng, rng.randint(0, 60)), *(phrase if i % 3 == 0 else [])])

    def spans(text: list[str]) -> set[tuple[str, ...]]:
        return {tuple(text[i : i + 5]) for i in range(max(1, len(text) - 4))} if text else set()

    expected = {}
    for (d, text), (i, item) in product(enumerate(texts), enumerate(items)):
        shared = len(spans(text) & spans(item))
        if shared >= 0.8 * len(spans(item)):
            expected[d, i] = shared
    frames = [spark.createDataFrame([(n, ", ".join(t).title()) for n, t in enumerate(x)], f"{key} long, text string") for key, x in (("doc_id", texts), ("item_id", items))]
    found = decontaminate.find_leaks(*frames).collect()
    assert {(r["doc_id"], r["item_id"]): r["shared"] for r in found} == expected and len(found) == len(expected) > 150


def test_languages_on_held_out_texts(spark, docs, empty):
    rng = random.Random(4)
    kinds = {"aa": "the ing that er on".split(), "bb": "sch ung ein ü ver".split()}
    rows = [(i, " ".join("".join(rng.choices(kinds[k], k=3)) for _ in range(40)), k) for i in range(60) for k in kinds]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = languages.learn_profiles(frame.where("doc_id < 40"))
    out = languages.predict_languages(frame.where("doc_id >= 40").withColumn("doc_id", F.xxhash64("text")), profiles)
    truth = {r[0]: r[1] for r in frame.select(F.xxhash64("text"), "lang").collect()}
    assert all(r["lang_pred"] == truth[r["doc_id"]] and 0 <= r["score"] <= 1 for r in out.collect())
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {(r["lang_pred"], r["score"]) for r in languages.predict_languages(odd, profiles).collect()} == {("und", 0.0)}
    assert languages.keep_known_languages(docs, profiles, languages.learn_least_scores(frame, profiles)).columns == docs.columns
    assert languages.predict_languages(docs, languages.learn_profiles(empty)).count() == docs.count()


def test_texts_in_an_unlearned_language_go(spark):
    rng = random.Random(14)
    kinds = {"aa": "the ing that er on".split(), "bb": "sch ung ein ü ver".split(), None: "ńsk wcz ało prz jmy".split()}
    rows = [(i, " ".join("".join(rng.choices(kinds[k], k=3)) for _ in range(40)), k) for i in range(100) for k in kinds]
    rows += [(200 + i, "".join(rng.choices("bcdfghjklmnpqrstvwxz ", k=400)), None) for i in range(50)]  # made-up letter junk
    short = [(300 + i, " ".join("".join(rng.choices(kinds[k], k=3)) for _ in range(3)), k) for i in range(50) for k in ("aa", "bb")]
    frame = spark.createDataFrame(rows + short, "doc_id long, text string, lang string")
    profiles = languages.learn_profiles(frame)
    kept = languages.keep_known_languages(frame, profiles, languages.learn_least_scores(frame, profiles))
    assert {(r["doc_id"], r["lang"]) for r in kept.collect()} == {(i, k) for i, _, k in rows + short if k}


def test_languages_are_learned_from_every_labelled_text(spark):
    rng = random.Random(15)
    kinds = {"aa": "the ing that er on".split(), "bb": "sch ung ein ü ver".split()}
    rows = [(" ".join("".join(rng.choices(kinds[k], k=3)) for _ in range(rng.choice((2, 9)))), k) for _ in range(2000) for k in kinds]
    frame = spark.createDataFrame([*rows, ("not labelled", None)], "text string, lang string").withColumn("doc_id", F.monotonically_increasing_id())
    profiles, encode = languages.learn_profiles(frame), languages.TextVectors()
    sums = languages.unit(np.array([languages.unit(encode([t for t, k in rows if k == kind])[0]).sum(0) for kind in kinds]))
    assert profiles.names == ["aa", "bb"] and np.allclose(profiles.common, sums.mean(0), atol=2e-4)
    texts = [t for t, _ in rows]
    _, scores, levels = languages.classify(profiles, encode, texts + [t[:n] for n in (20, 80, 320) for t in texts if len(t) > n])
    expected = np.zeros(languages.LEVELS)
    for level in range(1, languages.LEVELS):
        at = np.sort((scores[levels == level] * 100).astype(int))
        expected[level] = at[len(at) // 100] / 300 if len(at) >= languages.LEAST_PER_LEVEL else expected[level - 1]
    # A score on the edge of a hundredth may fall to either side.
    assert np.allclose(languages.learn_least_scores(frame, profiles), expected, atol=1 / 299)


def test_letters_beyond_the_first_plane_are_letters(spark):
    rows = [(1, "\U0001e900\U0001e901 \U0001e902"), (2, "\U0001f600 \U0001f601"), (3, "plain")]  # Adlam letters, smileys
    frame = spark.createDataFrame([(9, "some plain words", "aa")], "doc_id long, text string, lang string")
    out = languages.predict_languages(spark.createDataFrame(rows, "doc_id long, text string"), languages.learn_profiles(frame))
    assert {r["doc_id"]: r["lang_pred"] for r in out.collect()} == {1: "aa", 2: "und", 3: "aa"}


def test_pipeline_keeps_unlabelled_documents_and_their_columns(spark, tmp_path):
    rng = random.Random(31)
    rows = [(i, " ".join(words(rng, 50)), None, "s", f"n{i}", i) for i in range(20)]
    schema = "doc_id long, text string, lang string, source string, _name string, _at int"
    given = spark.createDataFrame([*rows, (20, "12 34 !", None, "s", "n20", 20)], schema)
    given.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "no such words are in any of the texts")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = given
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == given.columns
    assert sorted(map(tuple, docs.collect())) == rows
    assert sorted(r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == list(range(20))


def test_learning_from_labels_shuffles_no_text(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs, labels = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "labels"))
    plan = queries.labelled(docs, labels, "toxic")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert not any("Exchange hashpartitioning" in line and "text" in line for line in plan.splitlines())


def test_toxicity_finds_insults_with_inserted_marks(spark, docs, empty):
    rng = random.Random(6)
    insults = ["grobnix", "zwackel", "fiesling"]  # made up for this test
    rows = [(i, " ".join([*words(rng, 40), rng.choice(insults) if i % 2 else "shomi"]), i % 2) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(frame.where("doc_id < 300"))
    scored = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(frame.where("doc_id >= 300"), model).collect()}
    assert sum((s >= 0.7) == bool(i % 2) for i, s in scored.items()) >= 95
    odd = spark.createDataFrame([(1, "so ein gro-b.nix"), (2, None), (3, "")], "doc_id long, text string")
    odd = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(odd, model).collect()}
    assert odd[1] >= 0.7 > 0.3 > odd[2] == odd[3]
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(empty.withColumn("toxic", F.lit(1)))).count() == docs.count()


def test_toxicity_learns_an_insult_of_two_words(spark):
    rng = random.Random(8)
    rows = []
    for i in range(600):  # "morvik" and "tselbun" are made up for this test, and harmless alone
        text = words(rng, 40)
        at = rng.randint(0, 39)
        text[at:at] = ["morvik", "tselbun"] if i % 2 else ["morvik", *words(rng, 3), "tselbun"]
        rows.append((i, " ".join(text), i % 2))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(frame.where("doc_id < 400"))
    scored = toxicity.score_toxicity(frame.where("doc_id >= 400"), model).collect()
    assert sum((r["score"] >= 0.7) == bool(r["doc_id"] % 2) for r in scored) >= 190
    apart = spark.createDataFrame([(1, "lomi morvik tselbun ka"), (2, "lomi morvik. Tselbun ka")], "doc_id long, text string")
    together, parted = (r["score"] for r in toxicity.score_toxicity(apart, model).orderBy("doc_id").collect())
    assert together >= 0.7 > 0.3 > parted  # a phrase ends with its sentence


def test_phrase_kernel_equals_brute_force():
    def parts(phrase: str) -> list[tuple[int, float]]:
        letters = [(i, x) for i, w in enumerate(phrase.split()) for x in (0, *toxicity.SYMBOL[list(w.encode())].tolist(), 0)]
        found = []
        for spots in combinations(range(len(letters)), 4):
            if spots[3] - spots[0] < toxicity.SPAN and letters[spots[3]][0] - letters[spots[0]][0] < 2:
                code = 0
                for spot in spots:
                    code = code * toxicity.SYMBOLS + letters[spot][1]
                found.append((code, toxicity.DECAY ** (spots[3] - spots[0] - 3)))
        return found

    phrases = ["grobnix", "gro bnix", "ab", "a b", "grobxnix lomi", "Éa zö", "x"]
    brute = [parts(p) for p in phrases]
    norm = [max(1, sum(v * v for _, v in b)) ** 0.5 for b in brute]
    found = toxicity.kernel(phrases, [toxicity.subsequences(p) for p in phrases])
    for i, a in enumerate(brute):
        for j, b in enumerate(brute):
            assert found[i, j] == pytest.approx(sum(v * w for c, v in a for d, w in b if c == d) / norm[i] / norm[j], abs=1e-5)


def test_chances_rise_with_scores():
    levels, chances = toxicity.rising_chance(np.array([1.0, 2, 2, 3, 4, 5, 6]), np.array([0.0, 0, 1, 0, 1, 1, 1]))
    assert levels.tolist() == [0, 1, 7 / 3, 5, 7] and (np.diff(chances) > 0).all() and 0 < chances[0] < chances[-1] < 1


def test_quality_on_held_out_texts(spark, docs, empty):
    rng = random.Random(9)
    rows = []
    for i in range(300):
        good = words(rng, 150)
        rows.append((i, " ".join(good if i % 2 else [*good[:80], *["BUY!!"] * 70]), i % 2))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(frame.where("doc_id < 200"))
    scored = quality.score_quality(frame.where("doc_id >= 200"), model).collect()
    assert sum((r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in scored) >= 98
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(docs, model).collect())
    assert quality.score_quality(docs, quality.fit_quality(empty.withColumn("quality", F.lit(1)))).count() == docs.count()


def test_fingerprints_recover_the_exact_difference(docs, empty):
    rows = [(r["doc_id"], r["text"] or "") for r in docs.where("doc_id is not null").dropDuplicates(["doc_id"]).collect()]
    rows.sort(reverse=True)
    found = fingerprints.compare_versions(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()
    found = {r["doc_id"]: r for r in found}

    def likeness(a: str, b: str) -> float:
        a, b = ({p for p in t.split("\n") if p} for t in (a, b))
        return len(a & b) / len(a | b) if a | b else 1.0

    prints = {}
    for i, (key, text) in enumerate(rows):
        after, half = rows[(i + 1) % len(rows)][1], len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert math.isclose(found[key]["near_edited"], likeness(text, edited)) and math.isclose(found[key]["near_next"], likeness(text, after))
        assert prints.setdefault(text, found[key]["fingerprint"]) == found[key]["fingerprint"]
    assert fingerprints.compare_versions(empty).count() == 0


RULES = [urls.Rule("allow", "com"), urls.Rule("block", "bad.com", "/x/"), urls.Rule("block", "net", "/ads/")]


def test_url_rules(spark):
    given = ["http://A.bad.COM/x/1?q", "https://bad.com/y", "http://notbad.com/x/1", "http://s.net/ads/7", None, "no scheme", "http://s.org#t"]
    rows = [(i, u, "old") for i, u in enumerate(given)]
    frame = spark.createDataFrame(rows, "page_id long, url string, host string")
    out = {r["page_id"]: r for r in urls.judge_urls(frame, RULES).collect()}
    assert len(out) == len(rows)
    assert [(out[i]["host"], out[i]["path"], out[i]["rule"], out[i]["verdict"]) for i in range(4)] == [
        ("a.bad.com", "/x/1", "bad.com/x/", "block"), ("bad.com", "/y", "com/", "allow"),
        ("notbad.com", "/x/1", "com/", "allow"), ("s.net", "/ads/7", "net/ads/", "block"),
    ]
    assert [(out[i]["host"], out[i]["path"], out[i]["verdict"]) for i in (4, 5, 6)] == [("", "", "allow"), ("", "", "allow"), ("s.org", "", "allow")]
    assert urls.judge_urls(frame.limit(0), RULES).count() == 0


def test_url_templates_equal_a_tree_built_by_hand(spark):
    """Shops name their products, so only what follows the name tells; one kind of page is mostly blocked."""
    rng = random.Random(12)
    rules = [urls.Rule("block", f"shop{h}.net", f"/p/{p}/") for h in range(2) for p in "abcdef"] + [urls.Rule("allow", "shop0.net", "/p/g/"), urls.Rule("allow", "shop1.net", "/q/")]
    given = [f"http://shop{rng.randrange(3)}.net/{rng.choice('pq')}/{rng.choice('abcdefghijklmnopqrstuvwxyz')}/{rng.choice(['buy', 'see', str(rng.randrange(9))])}" for _ in range(1500)]
    frame = spark.createDataFrame(list(enumerate(given)), "page_id long, url string")
    found = {r["page_id"]: r for r in urls.judge_urls(frame, rules, variety=9, least_support=40).collect()}

    paths = {i: [u.split("/")[2], *("*" if part.isdigit() else part for part in u.split("/")[3:])] for i, u in enumerate(given)}
    templates = {i: p[:1] for i, p in paths.items()}
    for level in range(1, 4):
        below: dict[tuple, dict[str, int]] = {}
        for i, p in paths.items():
            seen = below.setdefault(tuple(templates[i]), {})
            seen[p[level]] = seen.get(p[level], 0) + 1
        for i, p in paths.items():
            seen = below[tuple(templates[i])]
            templates[i] = [*templates[i], "*" if len(seen) > 9 and seen[p[level]] < 40 else p[level]]
    counts: dict[tuple, list[int]] = {}
    for i, r in found.items():
        for group in (tuple(templates[i]), ("branch", *templates[i][:-1])):
            known = counts.setdefault(group, [0, 0])
            known[0] += r["rule"] is not None
            known[1] += r["rule"] is not None and r["verdict"] == "block"
    verdicts = set()
    for i, r in found.items():
        (known, blocked), (all_known, all_blocked) = counts[tuple(templates[i])], counts["branch", *templates[i][:-1]]
        if known:
            share = all_blocked / all_known
            if abs(blocked / known - share) <= 2 * math.sqrt(share * (1 - share) / known):
                known, blocked = all_known, all_blocked
        assert r["template"] == "/" + "/".join(templates[i][1:]) and math.isclose(r["purity"], (blocked + 2.5) / (known + 10))
        if r["rule"] is None:
            assert r["verdict"] == ("block" if r["purity"] >= 0.5 else "allow")
            verdicts.add((r["host"], r["verdict"]))
    assert ("shop0.net", "block") in verdicts and ("shop2.net", "block") not in verdicts


def test_pages_beside_blocked_ones_are_judged_alike_at_every_size(spark):
    for n in (3, 40, 2000):
        given = [f"http://s.net/{'ads' if i % 3 else 'news'}/{i}" for i in range(n)]
        out = urls.judge_urls(spark.createDataFrame(list(enumerate(given)), "page_id long, url string"), RULES)
        assert {(r["path"][:4], r["verdict"]) for r in out.collect()} == {("/ads", "block"), ("/new", "allow")}

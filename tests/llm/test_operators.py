"""Training-text operators against plain restatements. All texts and vectors are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cuvee.llm import (bpe, embedding_dedup, jobs, language_id, license_scan, main_text, packing, quality_classifier,
                       quality_rules, simhash_dedup, substring_dedup)
from cuvee.llm.batches import hash_sample

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "one", "ein Wort — é x", "A" * 5000, "x y " * 4000, "### $$ 12 34 !!", "á ΑΣ İ <|endoftext|>'s"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    lexicon = ["".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 8))) for _ in range(900)]
    passage = rng.choices(lexicon, k=70)
    out = list(ODD)
    for i in range(90):
        words = rng.choices(lexicon, k=rng.randint(5, 260))
        if i % 4 == 0:
            at = rng.randint(0, len(words))
            words[at:at] = passage[rng.randint(0, 12) :]
        out.append(" ".join(words))
        if i % 9 == 0:
            words[len(words) // 2] = "changed"
            out += [out[-1], " ".join(words)]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Shuffled ids, a repeated row, a null id, and extra columns whose names clash with results."""
    ids = random.Random(4).sample(range(1000), len(texts))
    rows = [*zip(ids, texts), (ids[20], texts[20]), (None, texts[21])]
    return spark.createDataFrame([(i, t, 1.0, "k") for i, t in rows], "doc_id long, text string, score double, row string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(df):
    return [(r.doc_id, r) for r in df.collect()]


def test_quality_counts(docs, texts, empty):
    got = by_id(quality_rules.apply_quality_rules(docs, None))
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(got) == len(texts) + 2
    for key, r in got:
        words = WORD.findall(text[key])
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in text[key].split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text[key])), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words)) and r.kept != r.base_failed
    assert quality_rules.apply_quality_rules(empty, None).count() == 0


def test_trees_respect_signs():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 3))
    y = (x[:, 0] + 0.3 * np.sin(12 * x[:, 0]) + 0.2 * rng.standard_normal(3000) > 0.6).astype(int)
    from cuvee.llm.boosting import fit_trees
    trees = fit_trees(x, y, [1, 0, 0])
    grid = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.5), np.full(200, 0.5)])
    assert (np.diff(trees.score(grid)) >= -1e-12).all() and ((trees.score(x) > 0.5) == y).mean() > 0.8


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = jobs.quality_scores(spark, folder).join(labels, "doc_id").where("held_out")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    named = jobs.document_languages(spark, folder).join(known, "doc_id").where("held_out")
    assert named.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_models_without_data(docs, empty):
    labels = empty.select("doc_id", F.lit(1).alias("quality"))
    assert quality_classifier.fit_quality_model(docs, labels) is None
    assert {r.score for _, r in by_id(quality_classifier.score_quality(docs, None))} == {0.5}
    model = language_id.fit_languages(empty.withColumn("lang", F.lit("xx")))
    assert {r.lang_pred for _, r in by_id(language_id.identify_languages(docs, model))} == {"und"}


def test_mixed_text_names_both_languages():
    one, two = "bado keli muno " * 60, "thrix wyrd glymf " * 60
    table = np.stack([language_id.gram_counts(one) + 0.1, language_id.gram_counts(two) + 0.1, np.ones(language_id.GRAM_CLASSES)], 1)
    model = language_id.LanguageModel(["a", "b", "c"], table / table.sum(0))
    assert np.allclose(model.proportions(one + two * 3), [0.22, 0.78, 0], atol=0.05) and model.proportions(one)[0] == 1


def test_only_letters_count_for_languages():
    model = language_id.LanguageModel(["a"], np.full((language_id.GRAM_CLASSES, 1), 1 / language_id.GRAM_CLASSES))
    assert model.proportions("\U0001F600\U0001F680 \U0001F377").max() == 0 and model.proportions("\U00020000\U00010400")[0] == 1


def test_licences():
    notice = "x y Released under the (MIT) licence, the MIT License. Permission"
    template = "released under the mit license".split()
    words = re.findall(r"\w+", notice.lower())
    assert license_scan.find_template(words, template, 0.8)[0][2] >= 0.8
    assert license_scan.find_template("released the mit".split(), template, 0.8) == []
    assert license_scan.align("a b c d e".split(), "a x c e d".split())[:2] == [(0, 0), (2, 2)]


def test_alignment_equals_the_longest_common_sequence():
    """Made-up word lists: exact where every word is unique, and never out of order where words repeat."""
    rng = random.Random(4)
    for unique in (True, False) * 60:
        one, other = ([f"w{n}" for n in (rng.sample(range(25), 18) if unique else rng.choices(range(9), k=18))] for _ in range(2))
        best = [[0] * 19 for _ in range(19)]
        for i in range(18):
            for j in range(18):
                best[i + 1][j + 1] = best[i][j] + 1 if one[i] == other[j] else max(best[i][j + 1], best[i + 1][j])
        pairs = license_scan.align(one, other)
        assert all(one[i] == other[j] for i, j in pairs)
        assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))
        assert len(pairs) == best[18][18] if unique else len(pairs) <= best[18][18]


def test_short_licence_notices(spark):
    """Made-up sentences that name a licence in the usual short ways, and some that only look like it."""
    assert found_licences(spark, [
        "Licensed under the Apache License 2.0.", "Licensed under Apache-2.0.", "// SPDX-License-Identifier: MIT", "released under the GPL v3.",
        "Creative Commons Attribution-ShareAlike License 4.0", "SPDX-License-Identifier: GPL-2.0-or-later", "available under the MIT license",
        "This is GPLv2 software, distributed under the GPLv2.", "Text under CC-BY-4.0.", "Creative Commons Attribution 3.0 Unported",
        "SPDX-License-Identifier: Foo, not MIT", "They study under Apache pilots at MIT, version 2.0"]) == [
        ["Apache-2.0-notice"], ["Apache-2.0-notice"], ["MIT-tag"], ["GPL-3.0-notice"],
        ["CC-BY-SA-4.0-notice"], ["GPL-2.0-tag"], ["MIT"], ["GPL-2.0-notice"], ["CC-BY-4.0-notice"], ["CC-BY-3.0-notice"], [], []]


def test_licences_in_odd_rows(spark, docs, empty):
    rows = [(None, "Released under the MIT License", "x"), (1, None, "y"), (1, "", None), (2, "Released under the MIT License", "x"),
            (2, "Released under the MIT License", "x")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, license string")).collect()
    assert Counter((r.doc_id, r.license) for r in found) == {(None, "MIT"): 1, (2, "MIT"): 2}
    assert license_scan.scan_licenses(docs).count() == license_scan.scan_licenses(empty).count() == 0


def found_licences(spark, notices):
    rows = spark.createDataFrame(list(enumerate(f"Some words first. {n} And more." for n in notices)), "doc_id long, text string")
    found = {i: [] for i in range(len(notices))}
    for r in license_scan.scan_licenses(rows).collect():
        found[r.doc_id].append(r.license)
    return list(found.values())


def test_licences_are_told_apart_by_name_and_version(spark):
    assert found_licences(spark, [
        "Released under the BSD License.", "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY-NC 4.0.",
        "Licensed under the Mozilla Public License, Version 2.0.", "Released under the Foo License.",
        "This work is licensed under the GNU Lesser General Public License, version 3."]) == [
        ["BSD"], ["CC-BY-4.0"], ["CC-BY-SA-4.0"], ["CC-BY-NC-4.0"], ["MPL-2.0"], [], ["LGPL-3.0"]]


def test_standard_licence_texts_and_headers(spark):
    texts = license_scan.standard_templates()
    plain = {name: re.sub("[{}]", "", text) for name, text in texts.items()}
    assert found_licences(spark, list(plain.values())) == [[name] for name in plain]
    header = ("This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public "
              "License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# any later version.")
    words = plain["GPL-3.0-text"].split()
    edited = " ".join(w for i, w in enumerate(words) if i < 40 or i % 11)
    assert found_licences(spark, [header, edited]) == [["GPL-3.0-header"], ["GPL-3.0-text"]]


def test_similar_vectors_are_linked(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((300, 32))
    near = base[:40].repeat(5, 0) + 0.12 * rng.standard_normal((200, 32))
    vectors = np.concatenate([base, near, base[:3] * 2, base[:3]]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [None] + [1.0] * 31), (904, [1.0]), (905, [])]
    got = {r.vec_id: r for r in embedding_dedup.link_embeddings(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(1) - 1
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= true).all() and found.sum() >= 0.95 * true.sum()
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i, _ in odd)


def test_large_group_of_similar_vectors_is_linked(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((1500, 32))
    vectors[::3] = rng.standard_normal(32) + 0.15 * vectors[::3]
    got = {r.vec_id: r for r in embedding_dedup.link_embeddings(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(1) - 1
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert true[::3].min() > 400 and (found <= true).all() and (found >= 0.95 * true).all()
    assert {got[i].component_id for i in range(0, 1500, 3)} == {0}


def test_vectors_without_partners(spark):
    """Made-up tables without usable vectors, and one whose other columns are named like the results."""
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embedding_dedup.link_embeddings(empty).collect() == []
    rows = [(1, None), (2, [0.0, 0.0]), (3, [])]
    got = embedding_dedup.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted(map(tuple, got)) == [(1, 0, 1), (2, 0, 2), (3, 0, 3)]
    clash = [(1, [1.0, 0.0], 7, "a"), (2, [1.0, 0.1], 8, "b"), (3, [0.0, 1.0], 9, None), (3, [0.0, 1.0], 9, None)]
    got = embedding_dedup.link_embeddings(
        spark.createDataFrame(clash, "vec_id long, embedding array<float>, n_links int, key string")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1), (2, 1, 1), (3, 1, 3), (3, 1, 3)]


def test_directions_for_similar_vectors_grow_slowly():
    """Combined in pairs, directions grow with the square root of all windows that are entered."""
    few, many = (embedding_dedup.plan_windows(n, 0.9) for n in (50_000, 50_000_000))
    assert few[0] == many[0] == 2 and many[2] < 4 * few[2]
    assert many[1] <= 1.1 * few[1] * (1000 * many[2] / few[2]) ** 0.5


def test_large_window_is_compared_in_blocks(monkeypatch):
    """Every pair of rows comes up once, within a window and between two parts of it."""
    monkeypatch.setattr(embedding_dedup, "BLOCK", 3)
    for other in 0, 1:
        window = pd.DataFrame({"key": range(11), "part": [i % 2 * other for i in range(11)], "one": 0, "other": other})
        pairs = Counter()
        for block, half in embedding_dedup.blocks_of(window):
            keys = block["key"].tolist()
            pairs.update(frozenset((a, b)) for i, a in enumerate(keys) for j, b in enumerate(keys)
                         if i < j and (not half or i < half <= j))
        assert pairs == Counter(frozenset((a, b)) for a in range(11) for b in range(a) if not other or (a - b) % 2)


def test_simhash_groups(docs, texts, empty):
    def fingerprint(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [(r.doc_id, fingerprint(r.text)) for r in docs.collect()]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j, (_, b) in enumerate(rows) if (a ^ b).bit_count() <= 3) for _, a in rows]
    names = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in set(group)}
    expected = Counter((key, f"{fp:016x}", names[g]) for (key, fp), g in zip(rows, group))
    got = simhash_dedup.near_duplicate_groups(docs).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in got) == expected
    assert simhash_dedup.near_duplicate_groups(empty).count() == 0


def test_close_fingerprints_are_connected():
    rng = np.random.default_rng(2)
    centers = rng.integers(0, 1 << 63, 300).astype(np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (3000, 3)).astype(np.uint64)
    points = np.unique(np.concatenate([rng.integers(0, 1 << 63, 3000).astype(np.uint64), centers,
                                       centers[rng.integers(0, 300, 3000)] ^ np.bitwise_xor.reduce(flips, 1)]))
    tree = simhash_dedup.plan_shards(points, 40 * simhash_dedup.SHARD_POINTS)
    links = [p for t in tree for _, rows in simhash_dedup.find_shards(points, t, 1) for p in simhash_dedup.link_points(points[rows], 3)]
    root = {int(p): int(p) for p in points}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in links:
        assert (a ^ b).bit_count() <= 3
        root[find(a)] = find(b)
    for i, p in enumerate(points):
        assert all(find(int(p)) == find(int(q)) for q in points[np.bitwise_count(points ^ p) <= 3])


@pytest.mark.parametrize("task", [substring_dedup.TASK, 4])
def test_repeated_passages(docs, empty, monkeypatch, task):
    """Also with common phrases dealt out in many parts."""
    monkeypatch.setattr(substring_dedup, "TASK", task)
    rows = docs.collect()
    first = {}
    for r in rows:
        words = WORD.findall(r.text or "")
        for i in range(len(words) - 49 if r.doc_id is not None else 0):
            key = tuple(words[i : i + 50])
            first[key] = min(first.get(key, r.doc_id), r.doc_id)
    expected = Counter()
    for r in rows:
        words = WORD.findall(r.text or "")
        gone = {i + k for i in range(len(words) - 49) if r.doc_id is not None and first[tuple(words[i : i + 50])] < r.doc_id for k in range(50)}
        expected[r.doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    got = substring_dedup.remove_repeated_passages(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in got) == expected
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


def test_tokens_equal_the_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    encoded = bpe.encode_texts(docs, path)
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    ids = {key: library.encode(t, add_special_tokens=False).ids for key, t in text.items()}
    assert all(r.ids == ids[key] for key, r in by_id(encoded))
    assert all(r.text == library.decode(ids[key], skip_special_tokens=False) for key, r in by_id(bpe.decode_ids(encoded, path)))
    assert [np.frombuffer(b, "<u4").tolist() for b in packing.BatchBpe(path).encode_all(texts)] == [
        library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_main_text_by_consensus(spark, docs):
    page = ("<body><header>Site</header><nav><a>Menu</a></nav><div class='post-{i}'><h1>T<b>it</b>le</h1><p>One &amp; "
            "two<br>three<p>Four<ul><li>a<li>b</ul><div class=ad>Buy</div><div id=comments>Reader: I liked every word of "
            "this, and more than that.</div></div><footer>f</footer><script>var a='</p>'</script>")
    rows = [(i, f"https://h.example/{i}", page.format(i=i)) for i in range(5)]
    rows += [(5, "https://h.example/x", "<body><p>Own text"), (6, None, None), (7, "nowhere", ""), (8, None, "just text")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "Title One & two three Four a b" for i in range(5)} | {5: "Own text", 6: "", 7: "", 8: "just text"}


def test_main_text_keeps_title_and_lead(spark):
    long = "A long text goes on here. " * 60
    inner = f"<h1>Title</h1><p>Lead</p><div class=body>{long}</div><section class=end>End</section>"
    links = "<div class=more>" + "<a href=x>Another page</a>" * 9 + "</div>"
    rows = [(1, "https://a.example/1", f"<body>{links}<article>{inner}</article>"), (2, "https://b.example/1", f"<body>{links}<div class=post>{inner}</div>"),
            (3, "https://c.example/1", f"<body>{links}<main>{inner}</main>")]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == dict.fromkeys((1, 2, 3), f"Title Lead {long}End")


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'>{}</div>", "<div class='widget Blog'>{}</div>", "<div class='elementor-widget elementor-text'>{}</div>",
    "<form id=aspnetForm>{}</form>", "<div data-id='menu-3'>{}</div>", "<div title='A hidden gem'>{}</div>", "<div class='promo-page'>{}</div>"])
def test_main_text_keeps_articles_that_look_like_furniture(page):
    article = "<h1>Title</h1><p>" + "A long text goes on here. " * 30
    sides = "<div class=sidebar>Latest posts of others</div><form>Your name <input> and address</form><div hidden>Not shown</div>"
    for html in (page.format(article + sides), page.format(article) + sides):
        assert main_text.page_text(f"<body><nav><a>Menu</a></nav>{html}", None) == "Title " + ("A long text goes on here. " * 30).strip()


def test_samples_of_huge_tables(spark, monkeypatch):
    """A sample is as small a share of a table as it takes; none at all is an error."""
    rows = spark.range(50000)
    assert 800 < hash_sample(rows, F.col("id"), 1000).count() < 1200 and hash_sample(rows, F.col("id"), 50000).count() == 50000
    monkeypatch.setattr(type(rows), "count", lambda _: 10**11)
    shares = [hash_sample(rows, F.col("id"), n).selectExpr("count(*)").first()[0] for n in (10**8, 10**9)]
    assert 20 < shares[0] < 90 and 400 < shares[1] < 600
    with pytest.raises(ValueError):
        hash_sample(rows, F.lit(1), 10)


def test_main_text_of_hosts_with_two_kinds_of_pages(spark):
    long = "A long text goes on here. " * 20
    rows = [(i, "https://h.example/a", f"<body><div><p>{long}</div><section><a>{'Link ' * 9}</a></section>") for i in range(6)]
    rows += [(i, "https://h.example/b", f"<body><div>Few words<a>{'Link ' * 9}</a></div><main><h1>Title</h1>{long}</main>") for i in (6, 7)]
    rows += [(8, "https://i.example/a", rows[0][2]), (9, "https://i.example/a", rows[0][2]), (10, "https://i.example/b", rows[6][2])]
    got = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {long}".strip() if i in (6, 7, 10) else long.strip() for i in range(11)}


def test_packing_is_gapless_and_tight(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_pieces(packing.cut_documents(docs, path, 512), ["doc_id", "piece"], 512).collect()
    ends, total = {}, sum(r.length for r in pieces)
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512 and len(ends) <= -(-total // 512) + 1
    assert packing.pack_pieces(packing.cut_documents(empty, path), ["doc_id", "piece"]).count() == 0


def test_pipeline_keeps_clean_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == before.columns
        docs = docs.checkpoint()
        assert 0.7 * before.count() < docs.count() <= before.count()
        before = docs
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_digests_match_texts(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    kept = jobs.passage_removals(spark, folder).where("n_removed = 0").limit(20).collect()
    text = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert all(r.kept_sha256 == hashlib.sha256(" ".join(WORD.findall(text[r.doc_id])).encode()).hexdigest() for r in kept)

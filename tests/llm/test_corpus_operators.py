import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from crisisflow.llm import near_duplicates
from crisisflow.llm.components import connected_components
from crisisflow.llm.fingerprints import compare_edited
from crisisflow.llm.language import fit_languages, label_languages, words_of
from crisisflow.llm.mixing import measure, mix_sources, with_quality_weights
from crisisflow.llm.near_duplicates import near_duplicate_components
from crisisflow.llm.nearest import scaled_vectors, top_k
from crisisflow.llm.packing import pack_documents
from crisisflow.llm.pages import extract_main_text
from crisisflow.llm.secrets import fit_formats, mask, redact, scan_secrets
from crisisflow.llm.token_records import read_records, write_records
from crisisflow.llm.tokens import read_tokenizer
from crisisflow.llm.toxicity import fit_toxicity, score_toxicity


def near_copies():
    """Made-up documents: groups of copies with a few words changed, empty ones and strangers."""
    draw, docs = random.Random(5), []
    for group, (size, changes) in enumerate([(14, 2), (9, 5), (1, 0), (3, 0)]):
        base = [f"g{group}w{draw.randrange(60)}" for _ in range(90)]
        for _ in range(size):
            words = list(base)
            for _ in range(changes):
                words[draw.randrange(90)] = f"n{draw.random()}"
            docs.append(" ".join(words))
    docs += [None, "", " \n", "short one", "Short  one", "short two"]
    draw.shuffle(docs)
    return list(enumerate(docs))


@pytest.mark.parametrize("region", [3, 32])
def test_near_duplicates_equal_all_pairs(spark, region):
    docs = near_copies()
    sets, parent = {}, {}
    for k, text in docs:
        words = re.findall(r"\S+", (text or "").lower())
        sets[k], parent[k] = ({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()), k
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]) and parent[a] != parent[b]:
                parent[a] = parent[b] = min(parent[a], parent[b])
                changed = True
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("class", F.lit(1))
    found = near_duplicate_components(table, region=region).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), parent[k]) for k, _ in docs}


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(10, 30)] + [(5, k) for k in range(100, 130)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 10 for k in range(10, 31)}, **{k: 5 for k in [5, *range(100, 130)]}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_records_round_trip_in_any_order(spark, scratch):
    docs = [(3, "Hello there, world"), (1, None), (2, ""), (2, "again"), (None, "no id")]
    tokenizer = read_tokenizer("word_bpe_49k.json")
    from tokenizers import Tokenizer

    encode = lambda t: [*Tokenizer.from_str(tokenizer).encode(t or "", add_special_tokens=False).ids, 1]
    folder = f"{scratch}/records"
    index = spark.read.parquet(write_records(spark.createDataFrame(docs, "doc_id long, text string"), tokenizer, folder, shards=2))
    back = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in read_records(index.orderBy(F.rand(1)), folder).collect()]
    key = lambda r: (r[0] or 0, r[1])
    assert sorted(back, key=key) == sorted(((k, encode(t)) for k, t in docs), key=key)


def test_packed_ids_are_whole(spark):
    docs = [(k, "some words " * (k * 40)) for k in range(20)] + [(50, None)]
    rows = pack_documents(spark.createDataFrame(docs, "doc_id long, text string"), read_tokenizer("byte_bpe_50k.json"), sequence_tokens=256).collect()
    for k, _ in docs:
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        assert sum(r.length for r in own) == own[0].doc_tokens and [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert own[-1].ids[-4:] == (1).to_bytes(4, "little")


def filled_by_halving(sizes, most=3):
    """Targets by source: one level of words per unit of weight, found by halving."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: k % 3 + 1 for k, s in enumerate(order)}
    total, low, high = sum(sizes.values()), 0.0, 3.0 * sum(sizes.values()) + 1
    for _ in range(200):
        level = (low + high) / 2
        given = sum(min(most * sizes[s], level * weights[s]) for s in order)
        low, high = (level, high) if given < total else (low, level)
    return {s: min(most * sizes[s], high * weights[s]) for s in order}


def test_mix_meets_targets_and_repeats(spark):
    docs = [(k, "ab"[k % 10 == 0], "word " * (k % 7 + 1), 2.0) for k in range(300)] + [(900, None, None, None), (901, "c", "x y", -1.0), (902, None, "x " * 50, None)]
    table = spark.createDataFrame(docs, "doc_id long, source string, text string, quality_weight double")
    weights = table.select(F.col("doc_id").alias("of"), "quality_weight")
    measured = measure(table).join(weights, F.col("doc_id") == F.col("of")).drop("of")
    rows = {r.doc_id: r for r in mix_sources(measured).collect()}
    assert len(rows) == 303 and all(0 <= r.taken <= 3 * r.size for r in rows.values())
    by = {s: [rows[k] for k, source, _, _ in docs if source == s] for s in ("a", "b", "c", None)}
    targets = filled_by_halving({s: sum(r.size for r in own) for s, own in by.items()})
    for source, own in by.items():
        assert own[0].target == pytest.approx(targets[source])
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert rows[901].taken == 6 and {k: r.taken for k, r in rows.items()} == {r.doc_id: r.taken for r in mix_sources(measured).collect()}
    assert mix_sources(measured.limit(0)).count() == 0


def test_mixing_does_not_shuffle_texts(spark):
    docs = spark.createDataFrame([(1, "a", "some text")], "doc_id long, source string, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    with_weights = with_quality_weights(measure(docs), labels)
    plan = with_weights._jdf.queryExecution().optimizedPlan().toString()
    join = plan.index("Join")
    assert "text#" not in plan[:join] and "text#" in plan[join:]


def test_repeated_documents_do_not_meet(spark):
    docs = [(k, f"document {k} " + "word " * (k % 50)) for k in range(200)] * 3
    rows = pack_documents(spark.createDataFrame(docs, "doc_id long, text string"), read_tokenizer("byte_bpe_50k.json"), sequence_tokens=512).collect()
    held = {}
    for r in rows:
        held.setdefault((r.sequence_id, r.doc_id), set()).add(r.copy)
    assert all(len(copies) == 1 for copies in held.values())
    assert {(r.doc_id, r.copy) for r in rows} == {(k, c) for k in range(200) for c in range(3)}


def test_edited_texts_use_the_next_document(spark):
    docs = [(5 * k, f"text {k} " * (k % 4)) for k in range(40)] + [(1000, None)]
    rows = {r.doc_id: r for r in compare_edited(spark.createDataFrame(docs, "doc_id long, text string"), ranges=7).collect()}
    for (k, text), (_, after) in zip(docs, docs[1:] + docs[:1]):
        text, after = text or "", after or ""
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert rows[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[k].n_chars == len(text)


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    rows = [(k, [float(x) for x in draw.normal(0, 0.3, 8)]) for k in range(300)] + [(k, [0.5] * 8) for k in range(300, 420)]
    odd = [(500, None), (501, [0.1, None] * 4), (502, [float("nan")] * 8), (503, [float("inf")] * 8)]
    vectors = scaled_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = {tuple(r) for r in top_k(vectors, vectors.where("vec_id % 60 = 0"), k=4, pivots=9).collect()}
    whole = np.floor(np.array([v for _, v in rows]) * 1024).astype(int)
    want = set()
    for q in range(0, 420, 60):
        best = sorted((-int(whole[q] @ whole[k]), k) for k in range(420) if k != q)[:4]
        want |= {(q, rank, k, -score) for rank, (score, k) in enumerate(best, 1)}
    assert found == want


def test_scores_of_large_components_are_exact(spark):
    rows = [(0, [3_000_000.0, 1.0]), (1, [3_000_000.0, 2.0]), (2, [3_000_000.0, 3.0]), (3, [1e30, 0.0])]
    vectors = scaled_vectors(spark.createDataFrame(rows[:3], "vec_id long, embedding array<double>"), scale=1)
    assert [tuple(r) for r in top_k(vectors, vectors.where("vec_id = 0"), k=2).orderBy("rank").collect()] == [
        (0, 1, 2, 9_000_000_000_003), (0, 2, 1, 9_000_000_000_002)]
    vectors = scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), scale=500)
    found = top_k(vectors, vectors.where("vec_id = 0"), k=3).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [3, 2, 1] and found[1].score == 1_500_000_000**2 + 500 * 1500


def test_texts_without_learned_languages(spark):
    texts = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    for docs in (texts, texts.limit(0)):
        found = label_languages(docs, fit_languages(docs)).collect()
        assert [(r.lang_pred, r.score) for r in found] == [("und", 0.0)] * docs.count()


def test_letters_of_all_planes(spark):
    train = spark.createDataFrame([(1, "plain latin words", "en")], "doc_id long, text string, lang string")
    texts = spark.createDataFrame([(1, "\U0001d400\U0001d401"), (2, "\U0001f3f4\U000e0067\U000e0062\U000e007f"), (3, "\U00020000")], "doc_id long, text string")
    assert [r.lang_pred for r in label_languages(texts, fit_languages(train)).orderBy("doc_id").collect()] == ["en", "und", "en"]


def test_languages_of_held_out_and_mixed_texts(spark):
    # Made-up languages that differ in their letters' neighbours.
    draw = random.Random(4)
    make = {"aa": lambda n: " ".join("".join(draw.choice(["ba", "do", "ki"]) for _ in range(3)) for _ in range(n)),
            "bb": lambda n: " ".join("".join(draw.choice(["sch", "urr", "pel"]) for _ in range(3)) for _ in range(n)), "cc": lambda n: " ".join(draw.choice(["мир", "дом", "лес"]) for _ in range(n))}
    train = spark.createDataFrame([(k, make[lang](30), lang) for k in range(60) for lang in make], "doc_id long, text string, lang string")
    texts = [make["aa"](20), make["bb"](20), make["cc"](9), None, "12 34 !", make["aa"](30) + " 7 " + make["bb"](12), "дом"]
    found = {r.doc_id: r for r in label_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), fit_languages(train)).collect()}
    assert [found[k].lang_pred for k in range(7)] == ["aa", "bb", "cc", "und", "und", "aa", "cc"]
    assert [s.lang for s in found[5].spans] == ["aa", "bb"] and texts[5][found[5].spans[1].start :].startswith(texts[5].split(" 7 ")[1][:5])
    assert all(0 <= r.score <= 1 for r in found.values())


def test_toxic_words_are_found_in_new_texts(spark):
    # Made-up insult "grumfel" with changing endings.
    draw = random.Random(6)
    clean = lambda: [f"w{draw.randrange(400)}x" for _ in range(40)]

    def toxic():
        words = clean()
        for _ in range(3):
            words.insert(draw.randrange(40), "grumfel" + draw.choice("abcdefgh"))
        return words

    train = [(k, " ".join(toxic() if k % 5 == 0 else clean()), int(k % 5 == 0)) for k in range(300)]
    model = fit_toxicity(spark.createDataFrame(train, "doc_id long, text string, toxic int"))
    texts = [" ".join(toxic()) + " grumfelzz", " ".join(clean()), None, ""]
    found = {r.doc_id: r for r in score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()}
    assert found[0].score >= 0.7 > max(found[k].score for k in (1, 2, 3))
    assert {texts[0][s.start : s.end][:7] for s in found[0].spans} == {"grumfel"} and len(found[0].spans) == 4


def test_languages_learn_from_every_labelled_text(spark):
    # Made-up words: each of 4,000 texts has one of its own letters' triples.
    letters = "abcdefghijklmnop"
    texts = [(k, "".join(letters[k // 16**p % 16] for p in range(3)), "xx") for k in range(4000)]
    model = fit_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    unseen = model.trigrams.min()
    assert all((model.trigrams[words_of([text]).cells[:4], 0] > unseen).all() for _, text, _ in texts)


def test_secrets_by_pattern_and_by_format(spark):
    # Made-up credentials.
    draw = random.Random(7)
    digits = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    rows = [(k, f"é text password={digits(18)} more") for k in range(200)]
    bare = digits(18)
    rows += [(900, f"leaked {bare} here"), (901, None), (902, "token=secret: abcdefgh1, call 555-123456789012"), (903, "AKIA" + "A1" * 8), (904, digits(40))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    formats = fit_formats(docs)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in scan_secrets(docs, formats).collect()}
    assert found[0] == [("assign", 7, 34)] and found[900] == [("like_assign", 7, 25)] and found[901] == found[902] == []
    assert found[903] == [("access", 0, 20)] and found[904] == [("hex", 0, 40)]
    clean = {r.doc_id: r.text for r in redact(docs, formats).collect()}
    assert clean[900] == "leaked <like_assign> here" and clean[901] is None and clean[902] == rows[202][1] and mask("abc", []) == "abc"


def test_short_secrets_and_secrets_without_digits(spark):
    # Made-up credentials: 10 hexadecimal digits, or 12 random capitals.
    draw = random.Random(8)
    make = lambda signs, n: "".join(draw.choice(signs) for _ in range(n))
    capitals = "GHJKLMNPQRSTVWXYZ"
    rows = [(k, f"the quick WEATHER STATION reports INTERNATIONAL news, secret={make('0123456789abcdef', 10) if k % 2 else make(capitals, 12)}") for k in range(300)]
    rows += [(900, "leaked 4f0a9c81d7 here"), (901, "leaked XQZKVWJGPLTX here"), (902, "THE INTERNATIONS REPORTS ON WEATHER STATIONS")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in scan_secrets(docs, fit_formats(docs.where("doc_id < 900"))).collect()}
    assert found[900] == [("like_assign", 7, 17)] and found[901] == [("like_assign", 7, 19)] and found[902] == []


def test_templates_need_different_pages(spark):
    body = "<div><p>{}</p></div><div><i>Imprint of the site</i></div>"
    pages = [(k, f"http://h.example/{k}", body.format(f"Text number {k}")) for k in range(6)] + [(20 + k, f"http://copy.example/{k}", body.format("Same")) for k in range(6)] + [(90, None, None)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[3] == "Text number 3" and found[22] == "Same\nImprint of the site" and found[90] == ""


def test_words_and_rare_blocks_are_no_templates(spark):
    body = "<div><p>Page {0} is on <b>Paris</b>, see <a>here</a></p><table><tr><td>{0}</td><td>12</td></tr></table>{1}</div><div>Imprint of the site</div>"
    pages = [(k, f"http://h.example/{k}", body.format(k, "<p>Thanks to all</p>" * (k < 6))) for k in range(40)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[3] == "Page 3 is on Paris, see here\n3\n12\nThanks to all" and found[30] == "Page 30 is on Paris, see here\n30\n12"


def test_templates_inside_articles_and_text_outside_them(spark):
    body = "<main><article><h1>Title {0}</h1><p>Long text of article number {0}</p><p>Second</p></article><p>Seen {1} times</p><div>Follow this site</div></main>"
    teaser = f"<h1>Title</h1><p>{'Real text. ' * 20}</p><p>End</p><article><a>Read this too</a></article>"
    pages = [(k, f"http://h.example/{k}", body.format(k, k).replace("Second", f"Second {k}")) for k in range(8)]
    pages += [(20 + k, f"http://copy.example/{k}", body.format("A", k)) for k in range(8)] + [(90, "http://t.example/", teaser)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title 3\nLong text of article number 3\nSecond 3\nSeen 3 times"
    assert found[23].startswith("Title A\nLong text of article number A\nSecond\nSeen 3 times")
    assert found[90] == f"Title\n{('Real text. ' * 20).strip()}\nEnd\nRead this too"


@pytest.mark.parametrize("html, text", [
    ("<html><head><title>T</title><meta charset=utf-8><body><div><p>Real text</p></div>", "Real text"),
    ("<title>T</title><p>Real text</p>", "Real text"),
    ("<body><title>Late title</title><p>Real text</p></body>", "Real text"),
    ("<pre><code><span class='comment'># adds one</span>\nx += 1</code></pre>", "# adds one x += 1"),
    ("<p>Real text</p><div class='comment'>First!</div>", "Real text"),
])
def test_valid_pages_keep_their_text(spark, html, text):
    pages = spark.createDataFrame([(1, "http://h.example/", html)], "page_id long, url string, html string")
    assert extract_main_text(pages).first().text == text


def test_crowded_regions_find_all_near_duplicates(spark, monkeypatch):
    """Many near copies that are partly similar enough: blocks find the same groups as all pairs do."""
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", 10)
    pick = random.Random(5)
    texts = []
    for family in range(3):
        words = [f"f{family}w{k}" for k in range(60)]
        for _ in range(45):
            own = list(words)
            for k in pick.sample(range(60), pick.choice([0, 1, 1, 2, 3])):
                own[k] = f"x{pick.random()}"
            texts.append(" ".join(own))
    texts += [None, "", "one two"]
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicate_components(docs, region=4).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))
    assert 6 < len(set(group)) < len(texts)

"""The operators on small rows made up for the tests, against plain-Python versions of their rules."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.llm import decontaminate, host_rules, html_text, jaccard_join, pieces, quality_model, sharding, token_counts, url_rules
from cinelake.llm.components import components
from cinelake.llm.jobs import tokenizer_file
from cinelake.llm.tables import discard, prepare, settle

WORD = re.compile("[^\x20\x09-\x0D]+")
ODD = [None, "", " ", "\n\n", "one", "ÉCOLE  a\u00a0b\tc", "x" * 50_000, "a b c d " * 3000, "same text here today", "same text here today"]


@pytest.fixture(scope="module")
def docs(spark):
    prepare(spark)
    rnd = random.Random(4)
    words = ["alpha", "beta", "gamma", "delta", "of", "the", "Sun", "rain,"] + [f"w{i}" for i in range(300)]
    texts = list(ODD)
    for _ in range(40):
        base = [rnd.choice(words) for _ in range(rnd.randint(5, 150))]
        texts.append(" ".join(base))
        for _ in range(rnd.randint(0, 3)):
            copy = list(base)
            copy[rnd.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    rows = [(i, t, f"host{i % 3}" if i % 7 else None, i) for i, t in enumerate(texts)]
    # columns named like those of the operators must not disturb them
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n long").withColumn("score", F.lit("x")).withColumn("sig", F.lit(1)).repartition(3)


def texts_of(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_shards_have_near_equal_bytes_and_gapless_places(spark, docs):
    weights = {s: s % 17 + 1 for s in range(200)}
    first = sharding.balance(weights, 4, slots=200)
    grown = sharding.balance(weights, 5, first, slots=200)
    for mapping, n in ((first, 4), (grown, 5)):
        load = Counter()
        for s, p in mapping.items():
            load[p] += weights[s]
        assert len(load) == n and max(load.values()) - min(load.values()) <= 17
    assert sum(first[s] != grown[s] for s in first) < 60  # about a fifth of the slots moves
    rows = docs.select("doc_id").withColumn("slot", sharding.slot_of("doc_id", slots=200))
    mapping = spark.createDataFrame(list(first.items()), "slot int, shard int")
    placed = sharding.assign_shards(rows, mapping, ["doc_id"]).groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("position").alias("d"), F.max("position").alias("m")).collect()
    assert all(r.n == r.d == r.m + 1 for r in placed)


def test_measures_match_a_plain_count(docs):
    for r in host_rules.judge(docs).collect():
        text = texts_of(docs)[r.doc_id] if r.doc_id < 12 else None
        if r.doc_id >= 12:
            continue
        w = WORD.findall(text or "")
        runs = Counter(zip(w, w[1:], w[2:]))
        repeat = {j for i, x in enumerate(zip(w, w[1:], w[2:])) if runs[x] > 1 for j in (i, i + 1, i + 2)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeat))
        assert r.base_failed == (len(w) < 50 or 2 * len(repeat) > len(w))


def test_a_host_of_poor_documents_is_rejected(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, "short", "bad") for i in range(300)] + [(300, good, "bad"), (301, good, None)] + [(400 + i, good, f"h{i % 5}") for i in range(300)]
    kept = {r.doc_id for r in host_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()}
    assert kept == {301, *range(400, 700)}
    assert {r.doc_id for r in host_rules.keep_good(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()} == kept


def test_the_longest_url_rule_wins(spark):
    rules = [("org", "/", "allow"), ("example.org", "/a/", "block"), ("example.org", "/a/b", "allow"), ("www.example.org", "", "block")]
    urls = [None, "", "no scheme", "http://example.org", "http://EXAMPLE.org/a/x?y", "http://m.example.org/a/b#t", "http://www.example.org", "x://notexample.org/a/", "http://com/a/", "http://example.org/a/x", "http://example.org/a/x"]

    def judged(url):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h), len(p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[2:] if fits else (None, "allow")))

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, spark.createDataFrame(rules, url_rules.RULES)).collect()}
    assert got == {i: judged(u) for i, u in enumerate(urls)}


def test_sections_share_out_all_tokens(docs):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coder, _ = token_counts.encoding(ranks)
    found = token_counts.section_tokens(docs, ranks).groupBy("doc_id").agg(F.sum("n_tokens").alias("n"), F.sum("n_chars").alias("c")).collect()
    for r in found:
        text = texts_of(docs)[r.doc_id] or "" if r.doc_id < 12 else None
        if text is not None:
            assert (r.n, r.c) == (len(coder.encode_ordinary(text)), len(text))
    assert token_counts.share_out(token_counts.np.array([2, 6, 9]), token_counts.np.array([0, 3])).tolist() == [1, 2]


def test_main_text_and_host_boilerplate(spark):
    menu = "<div>Subscribe to our weekly letter and never miss a single story again</div>"
    plain = [f"<body>{menu}<div>Story number {i} tells of event {i * 7}</div><script>x='<p>'</script>" for i in range(4)]
    marked = f"<nav>Home</nav>{menu}<article><h1>T</h1><p>a<b>b</b> &lt; c<p>d<div class='comments'>me too</div></article><footer>f"
    rows = [(i, "http://h.org/x", p) for i, p in enumerate([*plain, marked, marked, None, ""])]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Story number {i} tells of event {i * 7}" for i in range(4)}, 4: "T ab < c d", 5: "T ab < c d", 6: "", 7: ""}


def test_an_article_at_two_addresses_keeps_its_text(spark):
    menu = "<div>Subscribe to our weekly letter and never miss a single story again</div>"
    story = "The river rose by two metres overnight and the old bridge was closed"
    pages = [f"<body>{menu}<p>{story}</p><div class='ad'>Offer {i}</div>" for i in range(2)] + [f"<body>{menu}<p>Another story</p>"]
    rows = [(i, f"http://h.org/{i}", p) for i, p in enumerate(pages)]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: story, 1: story, 2: "Another story"}


def test_boilerplate_is_found_on_a_host_of_any_size(spark, monkeypatch):
    monkeypatch.setattr(html_text, "GROUP_PAGES", 2)
    pages = [f"<p>Story {i} is told</p><div>{i // 2} visitors have read this page since the counter was set</div><p>Part {i // 2}</p>" for i in range(40)]
    rows = [(i, f"http://h.org/{i}", p) for i, p in enumerate(pages)] + [(40, "http://small.org/", "<p>Part 1</p>")]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Story {i} is told" for i in range(40)}, 40: "Part 1"}


@pytest.mark.parametrize("page", ["<body class='has-sidebar menu'><p>Text</p>", "<article class='post comments-open share'><p>Text</p></article>", "<div class='no-sidebar'><p>Text</p></div>"])
def test_layout_names_do_not_hide_the_text(page):
    assert [(text, kind != html_text.SIDE) for text, kind in html_text.blocks(page)] == [("Text", True)]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<svg/><p>Story", "Story"),
        ("<script src='a.js' /><p>Story<script>x = '<p>no'</script>", "Story"),
        ("<svg viewBox='0 0 1 1'><text>no</text></svg>Story<title", "Story"),
        ("<title-card>Story</title-card><p>goes on", "Story goes on"),
        ("<p class=notice>Ad<p>Story", "Story"),
        ("<p class=notice>Ad<h2>Story</h2>", "Story"),
        ("<ul><li class=ad>Ad<li>Story<ul><li>goes<li>on</ul></ul>", "Story goes on"),
        ("<table><tr><td class=ad>Ad<td>Story<tr><td>goes on</table>", "Story goes on"),
        ("<p title=don't>Story</p><p>isn't over</p>", "Story isn't over"),
        ("<p data-id=notice title='class=ad'>Story</p>", "Story"),
        ("<a title=\"a > b\">Story</a>", "Story"),
        ("<p title=\"never closed>Story", "Story"),
        ("<div class=ad><p>Ad</p>Ad</div>Story", "Story"),
    ],
)
def test_loose_markup_keeps_the_text(page, text):
    assert " ".join(text for text, kind in html_text.blocks(page) if kind != html_text.SIDE) == text


def test_a_long_page_of_cut_off_tags_is_read_once():
    assert html_text.blocks("Story" + "<a x='" * 200_000) == html_text.blocks("Story" + "<p " * 200_000) == [("Story", html_text.OPEN)]


def test_pages_without_a_host_are_not_compared(spark, monkeypatch):
    line = "<p>The same line of ten words stands on each page</p>"
    for size in (2000, 2):  # in one group, and in several
        monkeypatch.setattr(html_text, "GROUP_PAGES", size)
        rows = [(i, [None, "", "no address"][i % 3], f"{line}<p>Page {i}") for i in range(9)]
        got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
        assert got == {i: f"The same line of ten words stands on each page Page {i}" for i in range(9)}


def test_repeated_runs_equal_a_search_of_all_pairs():
    rnd = random.Random(8)
    np = html_text.np
    for _ in range(200):
        size = [rnd.randint(1, 9) for _ in range(rnd.randint(1, 8))]
        owner = [rnd.randrange(3) for _ in size]
        tokens = [[rnd.randrange(2) for _ in range(n)] for n in size]
        want = [[False] * n for n in size]
        for a, b in ((a, b) for a in range(len(size)) for b in range(len(size)) if owner[a] != owner[b]):
            for i in range(size[a] - 2):
                if any(tokens[a][i : i + 3] == tokens[b][j : j + 3] for j in range(size[b] - 2)):
                    want[a][i : i + 3] = [True] * 3
        got = html_text.repeated(np.array(sum(tokens, [])), np.repeat(owner, size), np.repeat(np.arange(len(size)), size), run=3)
        assert got.tolist() == sum(want, [])


def test_pieces_equal_the_library(docs):
    import sentencepiece

    model = tokenizer_file("piece_bpe_32k.model")
    library, mine = sentencepiece.SentencePieceProcessor(model_file=model), pieces.Pieces(model)
    rnd = random.Random(2)
    texts = [*ODD[1:], "▁▁ x ", "<s></s><0x41>", "漢字 😀\u0000", *("".join(rnd.choice("abcdehinorst  .,\n▁é漢") for _ in range(40)) for _ in range(500))]
    for t in texts:
        ids = library.encode(t, add_eos=True)
        assert mine.encode(t) == ids and mine.decode(ids) == library.decode(ids)
    assert {r.doc_id: r.n_tokens for r in pieces.round_trip(docs, model).collect()}[0] == 1


def groups_by_all_pairs(texts, words, percent):
    """Set size and smallest linked id of every text, by comparing all pairs."""
    sets = {}
    for i, t in texts.items():
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("words, percent", [(4, 85), (2, 60)])
def test_similar_groups_equal_all_pairs(docs, words, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs, words=words, percent=percent).collect()}
    assert got == groups_by_all_pairs(texts_of(docs), words, percent)


@pytest.mark.parametrize("percent", [85, 70])
def test_texts_made_of_the_same_passages(spark, percent):
    rnd = random.Random(8)
    passages = [" ".join(f"w{rnd.randrange(5000)}" for _ in range(rnd.choice([12, 25, 40]))) for _ in range(14)]
    texts = {i: " ".join(rnd.sample(passages, rnd.choice([5, 7, 9]))) for i in range(260)}
    for i in range(260, 300):  # the passages of an earlier text, one word changed
        words = texts[i - 200].split()
        words[rnd.randrange(len(words))] = "other"
        texts[i] = " ".join(words)
    held = min(sum(p in t for t in texts.values()) for p in passages)
    assert held > jaccard_join.LONG_LIST
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(table, percent=percent).collect()}
    assert got == groups_by_all_pairs(texts, 4, percent)


def test_texts_with_a_short_passage_in_common_are_entered_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "COMMON_SHARE", 1)  # passages count as rare, as in a large table
    again, enter = [], jaccard_join._part_postings
    monkeypatch.setattr(jaccard_join, "_part_postings", lambda sets, *rest: again.append(sets.count()) or enter(sets, *rest))
    rnd = random.Random(3)
    passages = [" ".join(f"p{k}{c}" for c in "abcd") for k in range(8)]
    texts = {i: " ".join([f"{i}x{k}" for k in range(110)] + [f"{p} {i}y{p[:2]}" for p in rnd.sample(passages, 2)]) for i in range(400)}
    texts |= {i + 400: texts[i].replace(f"{i}x50 ", "other ") for i in range(30)}
    assert min(sum(p in t for t in texts.values()) for p in passages) > jaccard_join.LONG_LIST
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(table).collect()}
    assert got == {i: i % 400 for i in texts}
    assert again == [0]


@pytest.mark.parametrize("percent", [85, 70])
def test_partners_are_found_however_many_of_their_lists_are_long(spark, monkeypatch, percent):
    monkeypatch.setattr(jaccard_join, "COMMON_SHARE", 1)
    monkeypatch.setattr(jaccard_join, "LONG_LIST", 6)
    rnd = random.Random(12)
    passages = [" ".join(f"w{rnd.randrange(5000)}" for _ in range(10)) for _ in range(40)]
    texts = {}
    for i in range(0, 320, 2):
        words = " ".join(rnd.sample(passages, rnd.randrange(12))).split() + [f"{i}x{k}" for k in range(rnd.randrange(20, 90))]
        texts[i] = " ".join(words)
        for k in rnd.sample(range(len(words)), rnd.randrange(1, 2 + len(words) // 40)):
            words[k] = "other"
        texts[i + 1] = " ".join(words[rnd.randrange(1 + len(words) // 12):])
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(table, percent=percent).collect()}
    want = groups_by_all_pairs(texts, 4, percent)
    assert got == want and 20 < sum(i != c for i, (_, c) in want.items()) < 160


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}}


def test_edited_passages_are_found(spark):
    rnd = random.Random(5)
    passage = "".join(rnd.choice("abcdefgh ijklm") for _ in range(200)).strip()
    edited = passage[:50] + "Z" + passage[51:120] + passage[121:]
    other = "".join(rnd.choice("abcdefgh ijklm") for _ in range(400))
    rows = [(1, f"start {passage.upper()} end"), (2, f"{other} {edited}"), (3, other), (4, None), (5, ""), (6, passage[:120])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(9, passage), (10, None), (11, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontaminate.find_passages(docs, items).collect()}
    assert found == {(1, 9): 0, (2, 9): 2}
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()} == {3, 4, 5, 6}


def test_quality_model_learns_shapes(spark):
    rnd = random.Random(6)
    make = lambda good: " ".join(("%s" if good else "%s###") % rnd.choice(["sun", "rain", "wind", "snow"]) for _ in range(30))
    rows = [(i, make(i % 2 == 0), i % 2 == 0) for i in range(200)] + [(200, None, None), (201, "", None)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], int(r[2])) for r in rows[:100]], "doc_id long, quality int")
    scores = {r.doc_id: r.predicted for r in quality_model.score(docs, quality_model.train(docs, labels)).collect()}
    assert len(scores) == 202 and all(scores[i] == (i % 2 == 0) for i in range(100, 200))


def test_array_products_in_a_task_take_one_thread(spark):
    prepare(spark)
    found = spark.sparkContext.parallelize([0], 1).map(lambda _: os.environ.get("OPENBLAS_NUM_THREADS")).collect()
    assert found == ["1"]


def test_used_up_scratch_tables_are_deleted_and_others_stay(spark, docs, tmp_path):
    root = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    assert jaccard_join.similar_groups(docs).count() == docs.count()
    new = set(os.listdir(root)) - before
    assert new and not [name for name in new if name.startswith(("sets-", "shingles-"))]
    mine = settle(docs.select("doc_id"), "mine")
    folder = os.path.dirname(mine.inputFiles()[0].removeprefix("file://"))
    given = str(tmp_path / "given")
    mine.write.parquet(given)
    discard(mine)
    discard(spark.read.parquet(given))
    assert not os.path.exists(folder) and spark.read.parquet(given).count() == docs.count()


def test_kept_words_encode_like_the_library_with_any_spaces_around_them():
    import sentencepiece

    model = tokenizer_file("piece_bpe_32k.model")
    library, mine = sentencepiece.SentencePieceProcessor(model_file=model, add_eos=True), pieces.Pieces(model)
    for text in ["a b", "b a\n b", "one two  three", "one two three", "a\u00a0b one"] * 2:
        assert mine.encode(text) == library.encode(text)
    assert mine.words and all(isinstance(ids, bytes) for ids in mine.words.values())

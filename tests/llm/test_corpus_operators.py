"""Operators against brute force, exact round trips and odd rows."""

import hashlib
import os
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from made_up import prose
from pyspark.sql import Observation
from pyspark.sql import functions as F

from lakegate.llm import (contamination, html_text, language_model, packing, quality_rules, repeats, sharding,
                          simhash, toxicity, url_filter)

SPACED = re.compile("[^\x20\x09-\x0D]+")


def texts(rows):
    return [(r.doc_id, SPACED.findall(r.text or "")) for r in rows]


def test_every_operator_takes_odd_rows_and_empty_tables(spark, odd_documents):
    none = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for docs in (odd_documents, odd_documents.limit(0)):
        n = docs.count()
        sized = docs.withColumn("size", sharding.text_bytes("text") + 1)
        results = [
            sharding.balanced_shards(sized, "size", ["doc_id"], 3),
            quality_rules.add_rejecting_rule(docs),
            contamination.find_leaks(docs, none),
            repeats.remove_repeats(docs),
            simhash.near_duplicates(docs),
            toxicity.add_toxicity(docs, toxicity.train(docs, labels)),
            language_model.score_texts(docs, F.lit(True)),
            html_text.add_main_text(docs, html_text.learn_costs(docs, "text"), "text", "main"),
        ]
        assert [r.count() for r in results] == [n] * len(results)
        assert packing.pack(docs, packing.read_tokenizer()).agg(F.sum("length")).first()[0] or not n


def test_shards_are_contiguous_and_balanced(spark):
    rows = [(k % 50, 1 + k % 7) for k in range(1000)] + [(None, 3)] * 500
    got = sharding.balanced_shards(spark.createDataFrame(rows, "k long, size long"), "size", ["k"], 7).collect()
    by = defaultdict(list)
    for r in got:
        by[r.shard].append(r)
    assert all(sorted(r.slot for r in rs) == list(range(len(rs))) for rs in by.values())
    mean = sum(s for _, s in rows) / 7
    assert all(abs(sum(r["size"] for r in rs) - mean) <= 8 for rs in by.values())
    keys = [-1 if r.k is None else r.k for r in sorted(got, key=lambda r: (r.shard, r.slot))]
    assert keys == sorted(keys)


def test_url_rules_and_model(spark):
    urls = ["https://a.example.org/es/1", "http://EXAMPLE.org/en/12?q", "http://x.org/", "http://x.org", None, "nothing",
            "https://casino-slots.example.net/en/1", "https://town-museum.example.net/en/1", "http://notexample.com/de/#a"]
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, verdict string")
    got = {r.url: r for r in url_filter.filter_urls(pages, url_filter.train(url_filter.labelled_urls(spark))).collect()}
    assert [(got[u].rule, got[u].verdict) for u in urls[:3]] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow")]
    assert (got["http://x.org"].host, got["http://x.org"].path, got["http://x.org"].rule) == ("x.org", "", None)
    assert (got[None].host, got["nothing"].path) == ("", "")
    assert [got[u].verdict for u in urls[6:8]] == ["block", "allow"]
    assert got[urls[8]].rule == "com/de/"


def test_url_model_on_urls_of_other_builds(spark):
    # Made-up URLs; none comes from the patterns that the model learns from.
    unwanted = """http://m.vulkan-casino24.example/ru/igrat ftp://mirror.example/warez/office.rar http://xn--sexshop-berlin.example/
        https://shop.example/p/viagra-100mg-no-prescription http://livecams18.example/?model=77 https://jackpotcity.example/app
        http://payday-advance.example/apply.aspx https://freepornvideos.example/tag/a http://a.b.c.pokernights.example/
        https://ads.example/popunder.js""".split()
    ordinary = """https://kirche-neustadt.example/gottesdienste http://cs.uni.example/~meier/teaching/ss21.pdf https://alphabet.example/
        https://www.riverside-primary.example/parents/term-dates https://opendata.example/api/v2/stations.json http://1.2.3.4/readme
        https://musee-lorrain.example/expositions/2024 https://middlesexchoir.example/concerts git://code.example/parser.git
        https://recetas.example/tortilla-de-patatas""".split()
    urls = spark.createDataFrame([(u,) for u in unwanted + ordinary], "url string")
    got = {r.url: r.verdict for r in url_filter.filter_urls(urls, url_filter.train(url_filter.labelled_urls(spark)), rules=[]).collect()}
    assert sum(got[u] == "block" for u in unwanted) >= 8 and sum(got[u] == "allow" for u in ordinary) >= 9


def test_url_model_works_after_an_observed_query(spark):
    spark.range(3).observe(Observation("seen"), F.count(F.lit(1)).alias("n")).collect()
    urls = spark.createDataFrame([("https://kirche-neustadt.example/gottesdienste",)], "url string")
    assert url_filter.filter_urls(urls, url_filter.train(url_filter.labelled_urls(spark)), rules=[]).collect()[0].verdict == "allow"


def test_quality_measures_equal_counting(spark, odd_documents):
    lines = ["same line here", "", "same line here", " ", "a b c a b c a b c", "#tag & <b> 50%"]
    batch = pa.array(["\n".join(lines), *[r.text for r in odd_documents.collect()]])
    for lo, hi, chunk in quality_rules.in_chunks(batch):
        m = quality_rules.Measures(chunk)
        for k, text in enumerate(batch[lo:hi].to_pylist()):
            words = SPACED.findall(text or "")
            grams = list(zip(words, words[1:], words[2:]))
            seen = Counter(grams)
            inside = {i + j for i, g in enumerate(grams) if seen[g] > 1 for j in range(3)}
            full = [x for x in (text or "").split("\n") if SPACED.search(x)]
            assert (m.n_words[k], m.word_chars[k], m.n_dup_lines[k], m.n_repeat_words[k]) == (
                len(words), sum(map(len, words)), len(full) - len(set(full)), len(inside))


def test_cascade_order_does_not_change_what_is_kept():
    batch = pa.array([prose(1, 100), "too short", prose(2, 60).upper(), "### $$$ " * 60, prose(3, 70)])
    rules = quality_rules.BASE_RULES + quality_rules.STYLE_RULES
    for order in (rules, rules[::-1]):
        (_, _, chunk), = quality_rules.in_chunks(batch)
        assert (quality_rules.cascade(order, quality_rules.Measures(chunk)) < 0).tolist() == [True, False, False, False, True]


def test_main_text_of_pages():
    costs = html_text.tag_costs(html_text.count_tags("<nav><li><a>x</a></li></nav><article><p>a</p></article><div>b</div>"))
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header>Site name and slogan</header>
      <nav><a>Home</a><a>News</a></nav><div class="cookie-notice">We use cookies on this site</div>
      <div id="content"><h1>The &amp; title</h1><p>First <b>bold</b>\n  text&nbsp;here.<p>Second<br>line &lt;3</div>
      <section class="comments"><p>A reader says something that is quite long indeed</p></section><form>Mail</form></body></html>"""
    assert html_text.main_text(page, costs) == "The & title\nFirst bold text here.\nSecond line <3"
    assert [html_text.main_text(p, costs) for p in (None, "", "<p>", "<!-- open")] == [""] * 4


@pytest.mark.parametrize("page", [
    '<article><p class="share">Share<p>First words</p><p>Second words</p></article>',
    '<article><p class="share">Share <b>this<div>First words</div><p>Second words</article>',
    '<article><ul><li class="share">Share<ul><li>Mail</ul><li>First words</li></ul><p>Second words</p></article>',
    '<article><ul><li class="share">Share</ul><p>First words<p>Second words</article>',
    '<article><table><tr><td class="ad">Buy<td>First words<tr><td>Second words</table></article>',
    '<article><div class="ad"><p>Buy</div>First words<p>Second words</p></article>',
])
def test_skipped_elements_end_where_html_ends_them(page):
    assert html_text.main_text(page, html_text.tag_costs(Counter())) == "First words\nSecond words"


@pytest.mark.parametrize("page", [
    '<div class="content-sidebar-wrap"><article>{}</article><div class="sidebar">More to read</div></div>',
    '<div id="page" class="no-sidebar"><nav><a>Home</a></nav><div>{}</div></div>',
    '<body><form action="/"><div class="menu">Home</div><h1 class="page-header">{}</h1></form></body>',
    '<div class="text-widget">{}</div><div class="text-widget"></div><div class="footer">All rights</div>',
    '<article>{}</article><div class="comments">' + "<p>A reader says something long</p>" * 10 + "</div>",
])
def test_a_name_alone_does_not_hide_the_main_text(page):
    text = "\n".join(["Some words of the article itself"] * 5)
    page = page.format("".join(f"<p>{line}</p>" for line in text.split("\n")))
    assert html_text.main_text(page, html_text.tag_costs(Counter())) == text


POST = ["The old mill by the river opened again this spring", "Visitors can see how flour was made a century ago",
        "Children may turn the small stone by hand", "The tour takes an hour and ends in the garden"]
COMMENTS = "".join(f'<li class="comment"><article class="comment-body"><p>Reader {k} says that this was a really lovely day out '
                   "for the whole family and more</p></article></li>" for k in range(12))  # made up


@pytest.mark.parametrize("page", [
    '<article>{}</article><div class="comments">' + COMMENTS + "</div>",
    '<article>{}<section id="comments">' + COMMENTS + "</section></article>",
    '<div>{}</div><ol class="comment-list">' + COMMENTS + "</ol>",
    '<div>{}</div><div class="sidebar">' + "<p>Read also what our editors liked best in this long week</p>" * 20 + "</div>",
    '<main><div class="related">' + "<article><p>A teaser of some other story that you may like to read</p></article>" * 9
    + "</div>{}</main>",
])
def test_long_side_matters_stay_out(page):
    body = "".join(f"<p>{line}</p>" for line in POST)
    assert html_text.main_text(page.format(body), html_text.tag_costs(Counter())) == "\n".join(POST)


def test_all_that_a_page_marks_is_read():
    costs = html_text.tag_costs(Counter())
    page = "<p>Log in here to see your own pages</p><main><h1>Title</h1><p>Lead</p><article><p>Body</p></article></main><p>End</p>"
    assert html_text.main_text(page, costs) == "Title\nLead\nBody"
    page = f"<article><p>{POST[0]}</p></article><p>Between</p><article><header><h1>Two</h1></header><p>{POST[1]}</p></article>"
    assert html_text.main_text(page, costs) == f"{POST[0]}\nTwo\n{POST[1]}"


@pytest.mark.parametrize("tag", ["p", "div"])
def test_text_without_spaces(tag):
    lines = ["河边的老磨坊今年春天重新开放了。", "游客可以看到一百年前面粉是怎样磨成的。"]
    page = "<ul>" + "<li><a href=/>Log in</a></li>" * 4 + "</ul>" + "".join(f"<{tag}>{line}</{tag}>" for line in lines)
    costs = html_text.tag_costs(Counter({("li", "outside"): 900, ("ul", "outside"): 900, ("a", "outside"): 900}))
    assert html_text.main_text(page, costs) == "\n".join(lines)


@pytest.mark.parametrize("part", ["<a b", "</a b", "<script b", "<a b='", '<a b="x\'', "<!-", "<div class=ad>", "<p class=widget-x>",
                                  "<article><div class=comments>", "<b><i></b>", "</p>"])
def test_broken_markup_takes_no_long_time(part):
    began = time.perf_counter()
    html_text.main_text(part * ((1 << 18) // len(part)), html_text.tag_costs(Counter()))
    assert time.perf_counter() - began < 5


def test_benchmark_windows_equal_search(spark):
    item = prose(9, 30).split()
    items = [(1, " ".join(item)), (2, "short leaked answer"), (2, None), (3, ""), (4, " ".join(item[15:]))]
    docs = [(1, prose(1, 40) + " " + " ".join(item[5:15]).upper() + " end"), (2, " ".join(item[5:14])),
            (3, "a short, leaked: answer!"), (4, None), (5, " ".join(item * 2))]
    got = contamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                   spark.createDataFrame(items, "item_id long, text string"))
    found = {r.doc_id: (r.leak["items"], r.n) for r in got.withColumn("n", contamination.n_hit()).collect()}
    assert found == {1: (["1"], 10), 2: ([], 0), 3: (["2"], 3), 4: ([], 0), 5: (["1", "4"], 60)}


def test_benchmark_in_blocks_gives_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(1, prose(1, 20) + " x " + prose(2, 20)), (2, prose(3, 20))], "doc_id long, text string")
    items = spark.createDataFrame([(k, prose(k, 15)) for k in (1, 2, 3)], "item_id long, text string")
    whole = contamination.find_leaks(docs, items).select("doc_id", "leak").collect()
    monkeypatch.setattr(contamination, "BLOCK_WORDS", 10)
    assert sorted(contamination.find_leaks(docs, items).select("doc_id", "leak").collect()) == sorted(whole)


def test_repeated_passages_equal_search(spark, odd_documents):
    shared = prose(20, 13)
    extra = [(20, f"{prose(21, 5)}\n{shared} tail"), (21, f"{shared}  {prose(22, 4)}"), (22, " ".join(shared.split()[1:]))]
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    rows = texts(docs.collect())
    first = {}
    for i, words in rows:
        for k in range(len(words) - 12) if i is not None else ():
            window = tuple(words[k:k + 13])
            first[window] = min(first.get(window, i), i)
    want = Counter()
    for i, words in rows:
        gone = {k + j for k in range(len(words) - 12) if i is not None and first[tuple(words[k:k + 13])] < i for j in range(13)}
        want[i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    got = repeats.remove_repeats(docs).collect()
    assert Counter((r.doc_id, r.repeats.n_words, r.repeats.n_removed, " ".join(SPACED.findall(r.text or ""))) for r in got) == want


def test_near_duplicates_equal_all_pairs(spark, odd_documents):
    near = [(30 + k, prose(2, 300).replace(f"2x{7 * k} ", "changed ")) for k in range(8)]
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame(near, "doc_id long, text string"))
    rows, bits = docs.collect(), []
    for r in rows:
        words = (r.text or "").encode().lower().split()
        votes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        ones = np.unpackbits(np.array(votes, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0)
        bits.append(sum(1 << b for b in range(64) if 2 * int(ones[b]) > len(votes)))
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (bits[a] ^ bits[b]).bit_count() <= 3 and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    want = Counter((r.doc_id, b, min(q.doc_id for q, h in zip(rows, group) if h == g and q.doc_id is not None))
                   for r, b, g in zip(rows, bits, group))
    got = simhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.bits % (1 << 64), r.component_id) for r in got) == want


def test_groups_that_share_an_id_each_keep_a_document(spark):
    a, b, c = prose(1, 80), prose(2, 80), prose(3, 80)
    docs = spark.createDataFrame([(1, a), (1, b), (1, b), (2, a), (2, c), (3, c), (None, a)], "doc_id long, text string")
    kept = simhash.keep_one_of_each_group(docs).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (1, b), (2, c), (None, a)])


def test_trees_find_all_pairs_within_the_radius():
    random = np.random.default_rng(1)
    prints = np.unique(random.integers(0, 1 << 9, 300).astype(np.uint64))
    asked, near = simhash.Trees(np.zeros(len(prints), int), prints).near(np.arange(len(prints)), 2)
    want = {(a, b) for a in range(len(prints)) for b in range(len(prints))
            if a != b and int(prints[a] ^ prints[b]).bit_count() <= 2}
    assert set(zip(asked.tolist(), near.tolist())) == want and len(asked) == len(want)


def test_packed_ids_restore_every_document(spark, odd_documents):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = odd_documents.select(F.monotonically_increasing_id().alias("doc_id"), "text")
    docs = docs.union(spark.createDataFrame([(-k, prose(k, 30 + 11 * k)) for k in range(1, 60)], docs.schema))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in packing.pack(docs, packing.read_tokenizer()).collect():
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for doc_id, text in docs.collect():
        parts = sorted(pieces[doc_id], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in parts] == np.cumsum([0, *[p.length for p in parts]])[:-1].tolist()
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        size = np.cumsum([0, *[p.length for p in parts]])
        assert [p.offset for p in parts] == size[:-1].tolist() and size[-1] <= 2048


def test_language_model_counts_and_likelihood(spark):
    docs = [(k, prose(k % 5, 40) + " the end" * (k % 3)) for k in range(40)] + [(40, None), (41, "unseen")]
    learns = F.col("doc_id") < 41
    got = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(docs, "doc_id long, text string"), learns).collect()}
    count = Counter(w for i, t in docs if i < 41 for w in [*(t or "").split(), None])
    for i, text in docs:
        words = [*(text or "").split(), None]
        base = sum(np.log10((count[w] + 1) / (count.total() + len(count) + 1)) for w in words)
        assert got[i].base_score == pytest.approx(base) and got[i].n_known == sum(w in count for w in words)
    assert sum(got[i].score for i in range(40)) > sum(got[i].base_score for i in range(40))


def test_forward_likelihood_sums_over_all_paths():
    random = np.random.default_rng(3)
    model = language_model.States.of_counts(random.random(4 + 16 + 4 * language_model.CLASSES))
    for sequence in (np.array([5]), np.array([1, 7, 7, 2])):
        paths = np.array(np.meshgrid(*[range(4)] * len(sequence))).reshape(len(sequence), -1)
        each = model.start[paths[0]] * model.emit[sequence[0], paths[0]]
        for t in range(1, len(sequence)):
            each = each * model.move[paths[t - 1], paths[t]] * model.emit[sequence[t], paths[t]]
        assert model.forward([sequence])[0] == pytest.approx(np.log10(each.sum()))


def test_toxicity_flags_two_terms_only_together(spark):
    random = np.random.default_rng(5)
    rows = []
    for k in range(1200):  # made-up texts: toxic only if both marks meet
        a, b = random.random(2) < 0.5
        words = [f"w{x}" for x in random.integers(0, 40, 12)] + ["rats"] * int(a) + ["folk"] * int(b)
        rows.append((k, " ".join(words), int(a and b)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.where("doc_id < 900").select("doc_id", "toxic"))
    held = toxicity.add_toxicity(docs.where("doc_id >= 900"), model).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in held]) > 0.95

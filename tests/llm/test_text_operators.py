"""The text operators against brute-force versions, on small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import zlib

import pytest
import xxhash
from pyspark.sql import functions as F

from tripline.llm import (
    bpe, decontamination, html_text, quality_neighbours, quality_rules, sharding, simhash, toxicity, url_filter,
)

SCHEMA = "doc_id bigint, text string, fingerprint string, out int, key string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: NULL, empty, blank, repeated, near-equal, one very long; with column names that operators use."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 6)))
    texts = [None, "", " \n\t ", "one", "One", "a b", *(" ".join(word() for _ in range(draw.randint(3, 80))) for _ in range(40))]
    texts += [texts[10]] * 3 + [texts[11] + " x", " ".join(word() for _ in range(30_000)), "de " * 200, "line one\nline one\n\nx"]
    return spark.createDataFrame([(i, t, "f", 1, None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_fingerprints_and_components(docs, none):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {}
    for i, text in texts_of(docs).items():
        words = text.encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[i].fingerprint & (1 << 64) - 1 == prints[i]
    lowest = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    assert {i: r.component_id for i, r in got.items()} == lowest
    assert simhash.near_duplicates(none).count() == 0


def test_links_connect_a_crowded_bucket_dealt_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rows = spark.range(200).select(F.col("id").alias("node"), F.col("id").alias("fingerprint"))
    edges = simhash.links(rows).collect()
    near = {0}
    while more := {x for a, b in edges if (a in near) != (b in near) for x in (a, b)} - near:
        near |= more
    assert len(near) == 200 and all((a ^ b).bit_count() <= 3 for a, b in edges)


def test_rule_measures(docs, none):
    got = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    for i, text in texts_of(docs).items():
        words = text.split()
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        seen = {w: windows.count(w) for w in set(windows)} if len(words) < 1000 else {}
        covered = {k + d for k, w in enumerate(windows) if seen.get(w, 1) > 1 for d in range(8)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    assert got[len(got) - 1].n_dup_lines == 1 and not got[0].kept
    left = quality_rules.keep_good(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {i for i, r in got.items() if r.kept}
    assert quality_rules.judge(none).count() == 0


def test_encoding_like_the_library(docs, none):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    library = tokenizers.Tokenizer.from_file(path)
    extra = docs.select("doc_id", F.concat("text", F.lit(" It's<|endoftext|> ΑΣ 42! a\x1cb\x1f")).alias("text"))
    for table in (docs, extra):
        texts = texts_of(table)
        for r in bpe.round_trip(table, bpe.read_vocabulary(path)).collect():
            want = library.encode(texts[r.doc_id], add_special_tokens=False).ids
            assert r.ids == want and r.decoded == library.decode(want, skip_special_tokens=False)
    assert bpe.encode(none, bpe.read_vocabulary(path)).count() == 0


def test_page_text():
    page = (
        "<html><head><title>t</title></head><body><nav><a href=x>menu</a></nav><div class='cookie-notice'>we use</div>"
        "<article><h1>Big  news</h1><p>One &amp; <b>t</b>wo<br>three<p>four<script>x</script></p></article>"
        "<aside>side</aside><div id=comments><p>a reader's long, long comment</p></div><footer>end</footer>"
    )
    assert html_text.extract(page) == "Big news One & two three four"
    assert html_text.extract("") == "" and html_text.extract("<p>") == ""


def test_url_rules(spark):
    listed = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow")], "host string, path string, verdict string")
    urls = ["http://A.example.NET/en/1?q", "http://a.example.net/fr", "http://xnet/", "no url", None, "http://b.net", "ftp://b.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.verdicts(pages, listed).collect()}
    free, blocked = (None, "allow"), ("net/", "block")
    assert got == {0: ("example.net/en/", "allow"), 1: blocked, 2: free, 3: free, 4: free, 5: free, 6: blocked}
    assert url_filter.verdicts(pages, listed.limit(0)).where("verdict = 'allow'").count() == len(urls)


def test_long_lists_agree_with_trying_every_entry(spark):
    """Made-up sites and pages, with repeated entries, repeated pages and no pages at all."""
    draw = random.Random(8)
    host = lambda least=1: ".".join(draw.choice(("a", "b", "c", "shop")) + str(draw.randint(0, 11)) for _ in range(draw.randint(least, 3)))
    path = lambda: "/" + "".join(draw.choice(("x/", "y/", "en/")) for _ in range(draw.randint(0, 3)))
    listed = [(host(2), path(), draw.choice(("allow", "block"))) for _ in range(8_000)]
    urls = [f"http://{host()}{path()}p?q=1" for _ in range(1_500)]
    urls += urls[:1] * 300
    rules = {}
    for h, p, verdict in listed:
        rules[h + p] = max(verdict, rules.get(h + p, verdict))

    def expected(url):
        site, _, rest = url.removeprefix("http://").partition("/")
        rest, labels = "/" + rest.partition("?")[0], site.split(".")
        fits = [".".join(labels[i:]) + rest[:n] for i in range(len(labels)) for n in range(1, len(rest) + 1)]
        rule = max((f for f in fits if f in rules), key=lambda f: (len(f), f), default=None)
        return rule, rules.get(rule, "allow")

    table = spark.createDataFrame(listed + listed[:50], "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, u, "r", "h") for i, u in enumerate(urls)], "page_id bigint, url string, rule string, key string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.verdicts(pages, table).collect()}
    assert got == {i: expected(u) for i, u in enumerate(urls)}
    assert 100 < sum(rule is None for rule, _ in got.values()) < len(urls) - 100
    assert url_filter.verdicts(pages.limit(0), table).count() == 0


def test_shards(docs, none, tmp_path):
    rows = {r.doc_id: r for r in sharding.assign(docs, str(tmp_path / "maps"), 3).collect()}
    for shard in range(3):
        places = sorted(r.place for r in rows.values() if r.shard == shard)
        assert places == list(range(len(places)))
    for i, text in texts_of(docs).items():
        assert (rows[i].size, rows[i].text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
    assert sharding.assign(none, str(tmp_path / "empty")).count() == 0


def test_growth_edits_the_stored_map(spark, tmp_path):
    """Later runs start from the stored map: nothing moves without need, and a new shard only takes slots."""
    maps = str(tmp_path / "maps")
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), F.col("id").cast("int") % 50).alias("text"))

    def placed(rows, shards):
        return {r.doc_id: (r.shard, r.size, r.map_version) for r in sharding.assign(rows, maps, shards).collect()}

    first, again, grown = placed(docs, 4), placed(docs, 4), placed(docs, 5)
    assert first == again and {v for *_, v in first.values()} == {1} and {v for *_, v in grown.values()} == {2}
    moved = [i for i in first if first[i][0] != grown[i][0]]
    assert {grown[i][0] for i in moved} == {4} and 0.15 < len(moved) / len(first) < 0.25
    for result, shards in ((first, 4), (grown, 5)):
        loads = [sum(size for shard, size, _ in result.values() if shard == s) for s in range(shards)]
        assert max(loads) < 1.011 * sum(loads) / shards
    assert {shard for shard, *_ in placed(docs, 3).values()} == {0, 1, 2}


def test_written_shards_hold_every_row(docs, tmp_path, spark):
    shard_map = sharding.new_map([(1, 1)] * sharding.SLOTS, 3)
    sharding.write_shards(docs, str(tmp_path / "shards"), shard_map)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(r.doc_id for r in back.collect()) == sorted(texts_of(docs)) and set(docs.columns) < set(back.columns)


def test_changed_numbers_and_names_are_found(spark, docs):
    item = "Last week the farmer sold 12 apples to Anna , and then Anna gave 12 apples back to the shop near the old mill"
    texts = [item.replace("12", "31").replace("Anna", "Berta"), item.replace("12 apples to", "5 apples to"), "something else", None]
    pages = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "")], "item_id bigint, text string")
    found = decontamination.contaminated(pages, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.exact) for r in found] == [(0, 5, False)]
    assert decontamination.contaminated(docs, benchmark).count() == 0


def leaking(spark, items, texts):
    """Which of `texts` hold which of `items`, by their places in the lists."""
    pages = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    return sorted((r.doc_id, r.item_id) for r in decontamination.contaminated(pages, benchmark).collect())


BASKETS = (
    "last week the old farmer from the village by the river carried heavy baskets to Anna who counted them slowly "
    "and then sent all of the ripe fruit back to market"
)


def test_slots_outside_the_copied_part_do_not_matter(spark):
    item = BASKETS + " where Anna sold it"
    words = item.split()
    texts = [" ".join(words[:27]) + " before noon while it rained and Bert sat down", " ".join(words[9:]), "so " + " ".join(words[9:])]
    assert leaking(spark, [item], texts) == [(0, 0), (1, 0), (2, 0)]


def test_every_place_of_a_template_is_checked(spark):
    """One place has all words but gives two values to one number; the other is consistent and lacks the end."""
    item = BASKETS.replace("heavy", "12 heavy") + " and sold 12 of them again"
    mixed, changed = item.replace("12", "5", 1), item.replace("12", "31").removesuffix(" them again")
    assert leaking(spark, [item], [f"{mixed} . {changed}", f"{changed} . {mixed}", mixed]) == [(0, 0), (1, 0)]


def test_copies_in_other_case_are_found(spark):
    item = BASKETS.replace("farmer", "farmer Carl").replace("river", "river Rhine").replace("ripe", "ripe Boskoop")
    assert leaking(spark, [item], [item.upper(), item.lower(), item.title()]) == [(0, 0), (1, 0), (2, 0)]


def test_values_of_more_words_and_added_words_are_found(spark):
    texts = [BASKETS.replace("Anna", "Mary Ann"), BASKETS.replace("counted", "then counted"), BASKETS.replace("heavy ", "")]
    assert leaking(spark, [BASKETS], texts) == [(0, 0), (1, 0), (2, 0)]
    halves = BASKETS.split()[15:] + BASKETS.split()[:15]
    assert leaking(spark, [BASKETS], [" ".join(halves)]) == []


def test_items_without_a_telling_window_are_found_word_for_word(spark):
    items = ["What is the capital of Peru?", "Add 3 cm , Bo 4 kg , Al 5 km , Cy 6 mg , Di 7 ml , Ed 8 s", "?!"]
    texts = [f"He asked: {items[0]} Lima.", f"so {items[1]} now", "what is the capital of Chile", items[1].replace("7", "9"), "", None]
    assert leaking(spark, items, texts) == [(0, 0), (1, 1)]


def test_learned_scores(spark):
    """Made-up clean prose against texts with made-up insults, and against shouting."""
    draw = random.Random(5)
    prose = lambda: " ".join("".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 7))) for _ in range(60))
    rows = [(i, prose() + (" zonkface " if i % 2 else " ") + prose(), i % 2) for i in range(120)]
    table = spark.createDataFrame([*rows, (500, None, None), (501, "", None)], "doc_id bigint, text string, label int")
    labels = table.where("doc_id < 80").select("doc_id", "label")
    got = {r.doc_id: r for r in toxicity.score(table, toxicity.fit(table, labels)).collect()}
    assert all((got[i].score >= 0.5) == bool(label) for i, _, label in rows) and got[500].score == 0
    span, text = got[1].spans[0], rows[1][1]
    assert text[span.begin : span.end] == "zonkface"

    loud = table.withColumn("text", F.when(F.col("label") == 0, F.upper("text")).otherwise(F.col("text")))
    scores = quality_neighbours.score(loud, quality_neighbours.fit(loud, labels))
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in scores.where("doc_id < 120").collect())
    assert quality_neighbours.score(loud, quality_neighbours.fit(loud, labels.limit(0))).where("score = 0.5").count() == 122


def test_repeated_words_leave_the_counts_of_letter_pairs_alone():
    letters = range(97, 123)
    assert all(quality_neighbours.term_counts(bytes([a, b])).sum() == 1 for a in letters for b in letters)
    assert quality_neighbours.term_counts(b"of of the")[-1] == 1

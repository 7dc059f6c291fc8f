"""The operators against plain restatements on small tables; all texts and pages here are made up."""

import hashlib
import itertools
import os
import random
import time
import zlib
from collections import Counter

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

import corpus_pipeline
from paylake.config import run_dir
from paylake.llm import near_duplicates as near_duplicates_module
from paylake.llm import html_text, quality_rules, sharding, url_filter, warc, word_bpe
from paylake.llm.components import components
from paylake.llm.decontaminate import contaminated
from paylake.llm.line_dedup import dedup_lines
from paylake.llm.near_duplicates import near_duplicates
from paylake.llm.repeated_spans import remove_repeated

SCHEMA = "doc_id long, text string, lang string, kept string"


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdeinorst") for _ in range(rng.randrange(2, 9))) for _ in range(n)]


def sample():
    """Plain texts, exact and near copies, shared passages, null, empty, blank and repeated rows."""
    texts = [" ".join(words(i, 60)) + "\n" + " ".join(words(i + 500, 12)) for i in range(20)]
    near = words(3, 60)
    near[10] = "changed"
    shared = " ".join(words(77, 55))
    texts += [
        texts[0], texts[0], " ".join(near) + "\n" + " ".join(words(503, 12)),
        "short one", "short one", "", "  \n ", None, "x" * 900, "ab" * 700 + " end",
        "é" * 150 + shared + " ü", "other start " + shared, "a\nb\n\nc d e f g\nc d e f g",
    ]
    return [(i, t, "en" if i % 3 else None, "own") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(sample(), SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(20, 40)] + [(1, i) for i in range(2, 9)] + [(50, 50), (60, 61), (61, 60), (None, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {**dict.fromkeys(range(20, 41), 20), **dict.fromkeys(range(1, 9), 1), 60: 60, 61: 60}


def test_url_rules_and_classifier(spark):
    urls = [
        (1, "http://A.Example.NET/en/x?y"), (2, "http://example.net"), (3, "http://example.net/de"), (4, "no address"), (5, None),
        (6, "https://sub.site.org/fr/"), (7, "https://mega-casino.example.com/play"), (8, "https://river-museum.example.com/en/4"),
        (9, "http://notexample.com/de/1#a"), (10, "x://h?q://z/"),
    ]
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    table = spark.createDataFrame([(*row, "mine") for row in urls], "page_id long, url string, host string")
    found = url_filter.filter_urls(table, rules, url_filter.labelled_urls(spark))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert got[1] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[2][:3] == ("example.net", "", None)
    assert got[3][2:] == ("net/", "block")
    assert got[4] == got[5] == ("", "", None, "allow")
    assert got[6][2:] == ("org/fr/", "allow")
    assert (got[7][3], got[8][3]) == ("block", "allow")
    assert got[9][:3] == ("notexample.com", "/de/1", None)
    assert got[10][:2] == ("h", "")


def test_url_filter_works_in_a_session_that_has_observed_a_write(spark, tmp_path):
    seen = Observation()
    spark.range(5).observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(str(tmp_path / "rows"))
    assert seen.get == {"rows": 5}
    pages = spark.createDataFrame([("http://a.example/news",), (None,)], "url string")
    assert len(url_filter.filter_urls(pages, {}, url_filter.labelled_urls(spark)).collect()) == 2


def test_url_classifier_on_held_out_addresses(spark):
    labelled = url_filter.labelled_urls(spark).cache()
    held_out = "pmod(xxhash64(url), 4) = 0"
    found = url_filter.filter_urls(labelled.where(held_out).withColumnRenamed("verdict", "truth"), {}, labelled.where(f"NOT {held_out}"))
    rows = found.collect()
    assert sum(r.truth == r.verdict for r in rows) / len(rows) >= 0.7


def test_quality_counts_and_verdicts(spark, docs, nothing):
    loop = " ".join(["one two three four five six seven eight"] * 4)
    extra = [(100, loop, "en", None), (101, "# a|b\n# a|b\n\n\nc é", "en", None)]
    found = quality_rules.quality_rules(docs.union(spark.createDataFrame(extra, SCHEMA)))
    for r in found.collect():
        tokens = [w for w in (r.text or "").replace("\n", " ").split(" ") if w]
        windows = Counter(tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7))
        repeated = {j for i in range(len(tokens) - 7) if windows[tuple(tokens[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in (r.text or "").split("\n") if line.strip()]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(tokens), sum(map(len, tokens)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (sum((r.text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)))
        assert r.base_failed == (len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens))
        assert not (r.kept and r.base_failed)
    assert quality_rules.quality_rules(nothing).count() == 0


def test_quality_verdicts_agree_with_labels(spark, sf01):
    found = quality_rules.quality_rules(spark.read.parquet(f"{sf01}/documents.parquet"))
    rows = found.join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").where("NOT base_failed").collect()
    assert sum(r.kept for r in rows if r.quality == 1) / sum(r.quality == 1 for r in rows) >= 0.98
    assert sum(r.kept for r in rows if r.quality == 0) / max(sum(r.quality == 0 for r in rows), 1) <= 0.15


def test_quality_of_documents_in_the_smallest_of_many_languages(spark):
    rows = []
    for lang in range(40):
        alphabet, rng = chr(0x400 + lang) + chr(0x430 + lang) if lang == 39 else "abcdeinorst", random.Random(lang)
        common = ["".join(rng.choice(alphabet) for _ in range(7)) for _ in range(30)]
        for _ in range(3 if lang == 39 else 4):
            rows.append((len(rows), " ".join(rng.choice(common) for _ in range(300)), f"l{lang:02}", None))
    found = quality_rules.quality_rules(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    assert [r.doc_id for r in found if r.lang == "l39" and not r.kept] == []


def test_language_counts_hold_words_met_once_in_each_part(spark):
    rows = [(i, " ".join(words(4, 40)), "en", None) for i in range(6)]
    found = quality_rules.language_counts(spark.createDataFrame(rows, SCHEMA).repartition(6, "doc_id")).where("kind = 'word'")
    want = Counter(words(4, 40))
    assert sorted(r.n for r in found.collect()) == sorted(6 * n for n in want.values())


def test_near_duplicates(docs, nothing):
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert len(found) == docs.count()
    groups = Counter(r.group_id for r in found.values())
    assert {k: n for k, n in groups.items() if n > 1} == {0: 3, 3: 2, 23: 2, 25: 2, 30: 2}
    assert found[27].group_id == 25  # null and empty
    assert sum(r.kept for r in found.values()) == len(groups)
    assert near_duplicates(nothing).count() == 0


def test_near_duplicates_send_texts_in_small_batches(spark, monkeypatch):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before, seen, stored = spark.conf.get(name), [], near_duplicates_module.stored
    monkeypatch.setattr(near_duplicates_module, "stored", lambda *a: seen.append(spark.conf.get(name)) or stored(*a))
    near_duplicates(spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string"))
    assert set(seen) == {near_duplicates_module.BATCH_BYTES} and spark.conf.get(name) == before


def test_corpus_stages_send_texts_in_small_batches(spark, monkeypatch, tmp_path):
    name, seen = "spark.sql.execution.arrow.maxBytesPerBatch", []
    before = spark.conf.get(name)
    spark.createDataFrame([(1, "a b")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("same", lambda _, docs, folder: seen.append(spark.conf.get(name)) or docs)])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 1
    assert seen == [near_duplicates_module.BATCH_BYTES] and spark.conf.get(name) == before


def test_corpus_tokens_take_one_python_worker_a_task(spark, capsys):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    tokens = corpus_pipeline.tokenise(spark, docs, "")
    tokens.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert {r.doc_id: r.decoded.split() for r in tokens.collect()} == {1: ["a</w>", "b</w>"], 2: []}


def test_near_duplicates_that_are_alike_only_through_their_original(spark):
    original, rows = words(9, 200), []
    for i in range(1200):
        rng, copy = random.Random(i), list(original)
        for place in (rng.randrange(5, 60), rng.randrange(70, 125), rng.randrange(135, 195)):
            copy[place] = f"w{i}"
        rows.append((i, " ".join(copy)))
    rows[700] = (700, " ".join(original))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.group_id for r in found} == {0} and len(found) == len(rows)


def test_near_duplicates_just_below_the_threshold_never_become_pairs(spark, monkeypatch):
    original, rows = words(9, 200), []
    for i in range(600):
        rng, copy = random.Random(i), list(original)
        for place in (rng.randrange(5, 60), rng.randrange(70, 125), rng.randrange(135, 195)):
            copy[place] = f"w{i}"
        rows.append((i, " ".join(copy)))
    sets = [{tuple(text.split()[k : k + 5]) for k in range(196)} for _, text in rows]
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if group[i] != group[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    written, stored = [], near_duplicates_module.stored

    def counted(df, job):
        written.append((kept := stored(df, job)).count())
        return kept

    monkeypatch.setattr(near_duplicates_module, "stored", counted)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in found} == dict(enumerate(group))
    assert max(written) <= near_duplicates_module.BANDS * len(rows)


def test_line_dedup(docs, nothing):
    seen, want = [], {}
    for doc_id, text, *_ in sample():
        kept = []
        for line in (text or "").split("\n"):
            own = set(line.split())
            repeated = len(line.split()) >= 5 and any(len(own & s) >= 0.8 * len(own | s) for s in seen)
            if len(line.split()) >= 5:
                seen.append(own)
            if not repeated:
                kept.append(line)
        want[doc_id] = None if text is None else "\n".join(kept)
    assert {r.doc_id: r.text for r in dedup_lines(docs).collect()} == want
    assert dedup_lines(nothing).count() == 0


def test_line_dedup_removes_copies_of_long_lines_without_blanks(spark):
    line, short = "研究人员在报告中指出这一方法能够显著提高系统的整体效率并且降低了运行成本和维护难度同时改善用户体验", "第一章绪论"
    rows = [(2, f"{line}\n{short}"), (1, f"{short}\n{line}"), (3, line[:-1])]
    found = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: f"{short}\n{line}", 2: short, 3: line[:-1]}


def test_line_dedup_in_a_crowd_of_half_similar_lines(spark):
    base, rng = words(1, 40), random.Random(5)
    rows = []
    for i in range(900):
        line = list(base)
        for place in rng.sample(range(40), rng.randrange(3, 9)):
            line[place] = f"w{rng.randrange(10**9)}"
        rows.append((i, " ".join(line) + "\n" + " ".join(line[:20] + line[25:])))
    seen, want = [], {}
    for doc_id, text in rows:
        want[doc_id] = []
        for number, line in enumerate(text.split("\n")):
            own = set(line.split())
            if any(len(own & s) >= 0.8 * len(own | s) for s in seen):
                want[doc_id].append(number)
            seen.append(own)
    rng.shuffle(rows)
    found = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.removed_lines or [] for r in found} == want


def test_decontamination_tolerates_a_replaced_word(spark, docs, nothing):
    quote = words(7, 60)[20:45]
    quote[9] = "replaced"
    items = [(1, " ".join(quote)), (2, " ".join(words(999, 25))), (3, "too short"), (4, None), (5, " ".join(words(5, 60)[:10]).upper())]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r.item_ids for r in contaminated(docs, benchmark).collect()}
    assert found == {7: [1], 5: [5]}
    assert contaminated(nothing, benchmark).count() == 0
    assert contaminated(docs, benchmark.where("false")).count() == 0


def test_repeated_passages_byte_for_byte(docs, nothing):
    raw = {doc_id: (text or "").encode() for doc_id, text, *_ in sample()}
    met = Counter(t[i : i + 200] for t in raw.values() for i in range(len(t) - 199))
    found = {r.doc_id: r for r in remove_repeated(docs).collect()}
    assert found.keys() == raw.keys()
    for doc_id, text in raw.items():
        covered = {j for i in range(len(text) - 199) if met[text[i : i + 200]] > 1 for j in range(i, i + 200)}
        assert bytes(found[doc_id].kept) == bytes(b for i, b in enumerate(text) if i not in covered)
        assert sum(s.end - s.start for s in found[doc_id].removed) == len(covered)
    assert remove_repeated(nothing).count() == 0


def test_shards_are_even_and_keep_copies_together(spark, nothing):
    rows = [(i, f"text {i}" if i % 3 else f"copy {i % 7}") for i in range(1000)] + [(1000, None), (1001, "")]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=8).collect()
    texts = dict(rows)
    assert {r.doc_id: (r.size, r.text_crc32) for r in found} == {
        i: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows
    }
    counts = Counter(r.shard for r in found)
    assert sorted(counts) == list(range(8)) and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in counts.items())
    spread = Counter(t for t, _ in {(texts[r.doc_id], r.shard) for r in found if (texts[r.doc_id] or "").startswith("copy")})
    assert sum(spread.values()) / len(spread) < 4  # by chance each group would lie in all eight
    assert sharding.assign_shards(nothing).count() == 0


def test_archives_round_trip(spark):
    page = "<html>" + "long page\r\n\r\nWARC/1.1 é " * 60
    rows = [(1, "http://a/", page), (2, None, page), (3, "http://c d/\n", "small"), (4, "x", "small"), (5, "y", None), (6, "z", page)]
    path = run_dir(spark, "archives-test")
    warc.write_archives(warc.with_revisits(spark.createDataFrame(rows, "page_id long, url string, html string")), path)
    found = {r.page_id: r for r in warc.resolve(warc.read_archives(spark, path)).collect()}
    assert found.keys() == {1, 2, 3, 4, 5, 6}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        r = found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        again = html == page and page_id != 6
        assert (r.record_type, r.refers_to) == (("revisit", 6) if again else ("response", None))


def test_page_text(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
    <div class="site-header">Brand</div><article><header><h1>The &amp; title</h1></header><p>First   part<br>goes on
    <b>here.<p>Second&nbsp;part, <a href=x>linked</a>.</p><div class="advert">Buy!</div><ul><li>one<li>two</ul>
    <form><input name=q>Ask</form></article><section id="comments"><p>Nice!</p></section><footer>&copy; us</footer>"""
    rows = [(1, page), (2, None), (3, ""), (4, "plain words"), (5, "<p>a<p>b</i></div>"), (6, "<div>" * 3000 + "deep")]
    found = html_text.extract_text(spark.createDataFrame([(*r, "old") for r in rows], "page_id long, html string, text string"))
    got = {r.page_id: r.text for r in found.collect()}
    assert got[1] == "The & title\nFirst part goes on here.\nSecond part, linked.\none\ntwo"
    assert got == {**got, 2: "", 3: "", 4: "plain words", 5: "a\nb", 6: "deep"}


def test_page_text_inside_wrappers_named_like_surroundings(spark):
    text = "<p>The first long part of it.</p><p>The second long part of it.</p>"
    menu = "<div class=menu><a href=/>Home</a> <a href=/b>More pages</a></div>"
    pages = [
        f"<body><div class='content-sidebar-wrap'>{menu}<article>{text}<div class=related><p>See also</div></article></div>",
        f"<body><div class=has-sidebar><form><main>{text}</main></form></div><div class=sidebar>Aside</div>",
        f"<body><form action=go>{menu}<div>{text}</div></form><footer>Us</footer>",
        f"<body><article>{text}</article><div id=comments>{'<article><p>A long reply to all of it.</p></article>' * 9}</div>",
    ]
    found = html_text.extract_text(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")).collect()
    assert {r.page_id: r.text for r in found} == dict.fromkeys(range(4), "The first long part of it.\nThe second long part of it.")


def test_page_text_keeps_headings_and_sections_named_after_their_subject(spark):
    parts = [
        ('<h2 id="social-effects">', "Social effects"),
        ('<h2 id=share-prices class="notice">', "Share prices"),
        ('<section class="related-work">', "Related work"),
        ('<p data-id="comments">', "A paragraph with a number of its own."),
        ("<p title=a\"b>", "One with a stray quote."),
        ("<p><svg class=icon />", "One after a drawing."),
    ]
    around = ["site-footer", "comment-list", "adSlot", "cookie-notice", "social share", "nav_menu"]
    text = "".join(f"{tag}{words}</{tag[1:].split()[0].split('>')[0]}>" for tag, words in parts)
    page = f"<article>{text}{''.join(f'<div class="{name}">Elsewhere</div>' for name in around)}</article>"
    found = html_text.extract_text(spark.createDataFrame([(1, page)], "page_id long, html string")).first().text
    assert found.split("\n") == [words for _, words in parts]


@pytest.mark.parametrize("part", ["<a ", "<i>", "<i></b>", "<i><p>", '<a b="', "<a b='\">", "<!-", "<script", "<header>", "= <a ="])
def test_pages_of_broken_tags_take_time_in_proportion(part):
    def seconds(size: int) -> float:
        page = part * (size // len(part))
        start = time.process_time()
        html_text.main_text(page)
        return time.process_time() - start

    small = min(seconds(100_000) for _ in range(3))
    assert seconds(800_000) < 8 * 4 * small + 0.2


def test_page_text_of_an_article_that_holds_another(spark):
    inner = "<article>" + "<p>A long paragraph of the report quoted here.</p>" * 5 + "</article>"
    page = f"<main><h1>Site</h1><article><p>Introduction.</p>{inner}<p>Closing words.</p></article></main>"
    found = html_text.extract_text(spark.createDataFrame([(1, page)], "page_id long, html string")).first().text
    assert found.split("\n") == ["Introduction.", *["A long paragraph of the report quoted here."] * 5, "Closing words."]


def test_tokens_equal_those_of_the_tokenizers_library(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = ["ΟΔΟΣ. Don't STOP I'LL", "a<|endoftext|>b", "é ½ ² 가각 中文字", "z" * 3000, "\t\x1c\x85 x\r\ny", "a\u0558b \u1c89\u1c8a \ua7cex \U00016ea0"]
    table = docs.union(spark.createDataFrame([(200 + i, t, "en", None) for i, t in enumerate(odd)], SCHEMA))
    shared = word_bpe.load_vocabulary(spark, path)
    for r in word_bpe.decode(word_bpe.encode(table, shared), shared).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert bytes(r.token_ids) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)

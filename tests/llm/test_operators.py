"""Corpus operators against plain-Python versions on small tables that hold odd rows."""

from __future__ import annotations

import binascii
import hashlib
import math
import random
import re
import string
import unicodedata
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from cinerank.llm import (decontaminate, exact_dedup, language_id, language_model, line_dedup, mixing, near_dedup,
                          repeats, secrets, url_filter, words)
from cinerank.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node long, words string, run string"


def lowered(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def words_of(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", lowered(text)) if w]


@pytest.fixture(scope="module")
def rows():
    """Invented texts: random words, copies, edited copies, a shared passage, and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeghilnorstuü") for _ in range(rng.randint(2, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    texts = [text(rng.randint(1, 200)) for _ in range(60)]
    texts += [texts[3], texts[3].upper().replace("Ü", "ü"), texts[4] + " more", None, None, "", " \t\n ", "one", "one", "ONE two"]
    base = text(150).split()
    for k in range(12):  # a family whose members differ from the base, and more from each other
        own = list(base)
        for at in rng.sample(range(150), k // 2):
            own[at] = word()
        texts.append(" ".join(own))
    passage = text(60)
    texts += [f"{text(40)} {passage} {text(30)}" for _ in range(5)] + [text(20_000)]
    return [(i, t, ["en", "de", None][i % 3], ["a", "b", None, "é"][i % 4 if i > 40 else 0], None, None, "x", "y")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, rows, none):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[lowered(text)].append(i)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
                for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()} == expected
    assert exact_dedup.exact_duplicates(none).count() == 0
    # Identifiers of three bits stand for many chunks each, and those chunks still stay apart.
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs, id_bits=3).collect()} == expected
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {max(ids) for ids in groups.values()}
    # Whole rows that occur twice leave one.
    assert exact_dedup.drop_exact_duplicates(docs.unionByName(docs)).count() == len(groups)


def test_chunk_lists_decide_about_long_texts(spark):
    """Texts of the same chunks in another order, or with one of many chunks changed, are not copies."""
    parts = [f"{k} {'word ' * 300}end." for k in range(6)]
    texts = ["".join(parts), "".join(parts[::-1]), "".join(parts), "".join(parts[:5]) + parts[5].replace("end", "END"),
             "".join(parts[:3] + ["x"] + parts[3:]), "".join(parts[:5])]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), id_bits=2)
    assert {r.doc_id: r.keep_id for r in found.collect()} == {0: 3, 1: 1, 2: 3, 3: 3, 4: 4, 5: 5}


def test_near_duplicates(docs, rows, none):
    sets = {}
    for i, text, *_ in rows:
        w = words_of(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if j < i and a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    expected = {(i, len(s), root(i), root(i) == i) for i, s in sets.items()}
    assert {tuple(r) for r in near_dedup.near_duplicates(docs).collect()} == expected
    assert near_dedup.near_duplicates(none).count() == 0
    assert near_dedup.drop_near_duplicates(docs).count() == sum(kept for *_, kept in expected)


def test_components_of_a_long_path_and_a_hub(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 200)] + [(7, 7), (300, 299)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 200)}, 300: 299}


def repeated_words(texts):
    """How many words of each text lie in passages of 50 words that occur more than once."""
    runs, texts = Counter(), {i: words_of(t) for i, t in texts.items()}
    for w in texts.values():
        runs.update(tuple(w[k:k + 50]) for k in range(len(w) - 49))
    covered = {i: {p for k in range(len(w) - 49) if runs[tuple(w[k:k + 50])] > 1 for p in range(k, k + 50)}
               for i, w in texts.items()}
    return {i: len(places) for i, places in covered.items() if places}


def test_repeated_passages(docs, rows, none):
    found = repeats.repeated_passages(docs).collect()
    assert {r.doc_id: r.repeated_words for r in found} == repeated_words({i: t for i, t, *_ in rows})
    assert all(r.passages[0].start == 40 and r.passages[0].end == 100 for r in found if 82 <= r.doc_id < 87)
    assert repeats.repeated_passages(none).count() == 0


@pytest.mark.parametrize("parts", [1, 7])
def test_repeated_passages_with_many_partners(spark, parts):
    """Texts around one core share some words before it with some texts, and after it with others."""
    rng = random.Random(6)
    core, before, after = ([f"{side}{k}" for k in range(40)] for side in "cba")
    texts = {}
    for i in range(120):
        left, right = rng.randint(0, 24), rng.randint(0, 24)
        own = [f"x{i}y{k}" for k in range(60)]
        texts[i] = " ".join(own[:30] + before[40 - left:] + core[:34] + after[:right] + own[30:])
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(parts)
    assert {r.doc_id: r.repeated_words for r in repeats.repeated_passages(table).collect()} == repeated_words(texts)


def test_few_passages_are_left_to_count(spark, monkeypatch):
    """Pairs of texts share 49 words: their passages are told apart where the pair is compared, not over the cluster."""
    sizes = {}

    def stored(df, name, write=repeats.stored):
        sizes[name] = (table := write(df, name)).count()
        return table

    monkeypatch.setattr(repeats, "stored", stored)
    texts = [(i, " ".join([*(f"a{i}n{k}" for k in range(30)), *(f"core{i // 2}n{k}" for k in range(49)), *(f"b{i}n{k}" for k in range(30))]))
             for i in range(800)]
    assert repeats.repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).count() == 0
    assert sizes["repeated-runs"] > 700 and sizes["matches"] < 700


@pytest.mark.parametrize("size", [1, 3, 20])
def test_repeated_passages_of_runs_in_several_batches(spark, size):
    """Copies of a run that reach the comparison in different batches still count together."""
    rng = random.Random(size)
    texts = {i: " ".join([*(f"a{k}" for k in range(rng.randint(0, 24), 24)), *(f"core{i % 9}n{k}" for k in range(34)),
                          *(f"b{k}" for k in range(rng.randint(0, 24))), *(f"x{i}n{k}" for k in range(30))]) for i in range(90)}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, size)
    try:
        found = {r.doc_id: r.repeated_words for r in repeats.repeated_passages(table).collect()}
    finally:
        spark.conf.set(setting, before)
    assert found == repeated_words(texts) and found


def test_benchmark_items_are_found_despite_edits(spark, docs, rows, none):
    item = rows[84][1].split()[42:92]
    changed = [w + "x" if k in (7, 30) else w for k, w in enumerate(item)]
    far = [w + "x" if k % 7 == 3 else w for k, w in enumerate(item)]
    items = spark.createDataFrame([("same", " ".join(item)), ("edited", " ".join(changed[:20] + ["new"] + changed[20:])),
                                   ("far", " ".join(far)), ("none", None), ("empty", "")], "item_id string, text string")
    found = {(r.doc_id, r.item_id, r.distance) for r in decontaminate.find_benchmark_items(docs, items).collect()}
    assert found == {(i, "same", 0) for i in range(82, 87)} | {(i, "edited", 3) for i in range(82, 87)}
    assert decontaminate.drop_contaminated(docs, items).count() == len(rows) - 5
    assert decontaminate.find_benchmark_items(none, items).count() == 0
    assert decontaminate.find_benchmark_items(docs, items.limit(0)).count() == 0


def test_bit_parallel_distance():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ([rng.randint(0, 3) for _ in range(rng.randint(1, 9))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j - 1] + (x != y), last[j] + 1, row[-1] + 1))
        assert decontaminate.best_distance(a, b) == min(row)


def test_language_model(docs, rows, none, spark):
    training = docs.where("doc_id % 7 <> 2")
    counts = Counter(w for i, t, *_ in rows if i % 7 != 2 for w in [*words_of(t), None])
    total, kinds = sum(counts.values()), len(counts)
    for r in language_model.score_texts(docs, training).collect():
        tokens = [*words_of(rows[r.doc_id][1]), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in tokens))
        assert r.score < 0
    assert language_model.score_texts(none, training).count() == 0
    assert language_model.score_texts(docs, none).where("base_score = 0 AND n_known = 0").count() == len(rows)


def test_language_model_learns_what_follows_what(spark):
    """Two invented languages of twenty words each: context tells which one a text is in."""
    rng = random.Random(2)
    texts = [(i, " ".join(rng.choice("abcdefghij") + "mn"[i % 2] + rng.choice("xy") for _ in range(80))) for i in range(900)]
    table = spark.createDataFrame(texts, "doc_id long, text string").repartition(2)
    scored = language_model.score_texts(table.where("doc_id >= 800"), table.where("doc_id < 800")).collect()
    assert sum(r.score for r in scored) / sum(r.n_tokens for r in scored) > sum(r.base_score for r in scored) / sum(r.n_tokens for r in scored) + 0.15


def test_secrets(spark, none):
    def signed(prefix, body):  # made up for the test, with the checksum that such tokens carry
        digits, number = "", zlib.crc32(body.encode())
        for _ in range(6):
            number, d = divmod(number, 62)
            digits = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"[d] + digits
        return prefix + body + digits

    token = signed("ghp_", "a1B2" * 7 + "zz")
    # Invented credentials.
    texts = ["é PassWord = 'hunter2hunter2'", "token=secret=abcdefgh", "token: short secret:longenough1", "AKIAAKIA1234567890",
             "AKIA12", "0" * 31 + "g" + "f" * 40, f"x {token} y", f"{token[:-1]}_ {token}x", None, "", "ſecret=abcdefghijk"]
    patterns = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                 lambda m: len(m[2]) >= 8), ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
                ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 32)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.scan_secrets(table).collect()}
    for i, text in enumerate(texts):
        base = [(m.start(), k, m.end()) for k, (_, p, ok) in enumerate(patterns) for m in re.finditer(p, text or "", re.A) if ok(m)]
        assert [s for s in found[i] if s[0] != "hosting"] == [(patterns[k][0], a, b) for a, k, b in sorted(base)]
    assert [s for i in found for s in found[i] if s[0] == "hosting"] == [("hosting", 2, 42)]
    assert secrets.scan_secrets(none).count() == 0
    assert binascii.crc32(b"") == 0


def test_url_verdicts_and_cascade(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "x.org", "/a")]
    urls = ["http://WWW.Example.net/en/1", "http://example.net/de", "http://net", "ftp://a.x.org/ab?c", "http://evilx.org/a",
            "no scheme", None, "", "http://h?://x.net/", "http://x.org#/a"] + [f"http://h{i}.net{'/en/' * (i % 2)}" for i in range(300)]
    table = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    for r in url_filter.judge_urls(table, rules).collect():
        rest = (r.url or "").partition("://")[2]
        host = lowered(re.match("[^/?#]*", rest)[0])
        path = re.match("[^?#]*", rest[len(host):])[0]
        fits = [(len(h + p), v, h + p) for v, h, p in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *(max(fits)[:0:-1] if fits else (None, "allow")))
    universe = spark.range(20_000).selectExpr("CAST(id AS STRING) AS key", "id % 9 = 0 AS listed")
    cascade = url_filter.build_cascade(universe)
    assert len(cascade) > 2
    assert universe.where(url_filter.in_cascade(cascade, universe.key) != universe.listed).count() == 0


def test_site_lines(spark):
    pages = [(i, "s", f"menu\n own {i} \nfooter" if i % 2 else f"menu\nown {i}\n\n") for i in range(10)]
    pages += [(20, "t", "menu\nx"), (21, None, "menu"), (22, "s", None), (23, "s", "")]
    table = spark.createDataFrame(pages, "page_id int, host string, text string")
    found = {r.page_id: r for r in line_dedup.drop_site_lines(
        table, "page_id", table.host, line_dedup.text_lines(table.text), max_share=0.5).collect()}
    assert len(found) == len(pages)
    assert (found[1].text, found[1].n_lines, found[1].n_dropped) == ("own 1\nfooter", 3, 1)
    assert [found[i].text for i in (20, 21, 22, 23)] == ["menu\nx", "menu", "", ""]


def test_mix_meets_targets(docs, rows, none):
    found = mixing.mix_schedule(docs).collect()
    sizes = {i: len(words_of(t)) for i, t, *_ in rows}
    assert {r.doc_id: r.size for r in found} == sizes
    by_source = defaultdict(list)
    for r in found:
        assert r.taken == r.copies * r.size <= 3 * r.size
        by_source[r.source].append(r)
    assert sum(r[0].target for r in by_source.values()) == pytest.approx(sum(sizes.values()))
    for of in by_source.values():
        assert of[0].target <= 3 * of[0].source_size
        left = of[0].target - sum(r.taken for r in of)
        laps = min(r.copies for r in of if r.size)
        assert 0 <= left <= of[0].target / 1000 or abs(left) < min(r.size for r in of if r.size and r.copies == laps)
    assert set(map(str, mixing.mix_schedule(docs.repartition(3)).collect())) == set(map(str, found))
    mixed = mixing.mix_documents(docs).collect()
    assert Counter(r.doc_id for r in mixed) == Counter({r.doc_id: r.copies for r in found if r.copies})
    assert [r.mix_time for r in mixed] == sorted(r.mix_time for r in mixed)
    assert mixing.mix_schedule(none).count() == 0 == mixing.mix_documents(none).count()


def test_a_long_document_does_not_stop_its_source(spark):
    """Made-up sources: one holds a document as long as all others together; repeated rows are one document."""
    rows = [(i, "w " * 10, "a") for i in range(1000)] + [(1000, "w " * 10_000, "a"), (1000, "w", "a"), (1, "w " * 40_000, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    for seed in range(3):
        found = mixing.mix_schedule(docs, {"a": 1.0, "b": 5.0}, seed=seed).where("source = 'a'").collect()
        assert len(found) == 1001 and found[0].target == pytest.approx(60_001 / 6)
        assert abs(found[0].target - sum(r.taken for r in found)) <= 11


def test_targets_stop_at_what_a_source_can_give():
    targets = mixing.source_targets({"a": 10, "b": 100, "c": 100, "z": 0}, {"a": 3, "b": 1, "c": 1, "z": 1}, 210, 3)
    assert targets == {"a": 30.0, "b": 90.0, "c": 90.0, "z": 0.0}


def test_languages(spark, none):
    """Two invented languages; a text too short to tell follows its declaration or its host."""
    rng = random.Random(4)
    text = lambda i, n: " ".join("".join(rng.choice(["abcde", "vwxyz"][i]) for _ in range(5)) for _ in range(n))
    rows = [(i, text(i % 2, 30), ["aa", "bb"][i % 2], f"{'lr'[i % 2]}.example.com") for i in range(400)]
    model = language_id.train_trigram_model(spark.createDataFrame(rows, "doc_id long, text string, lang string, host string"))
    odd = [(1000, None, None, None), (1001, "", "BB-x", None), (1002, "qkjq hmlp" * 20, None, None), (1003, text(1, 9), None, "l.example.com")]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, host string")
    found = {r.doc_id: r.language for r in language_id.identify_languages(
        table, model, ["doc_id"], "text", table.lang, table.host).collect()}
    assert all(found[i] == lang for i, _, lang, _ in rows)
    assert [found[i] for i in range(1000, 1004)] == ["und", "bb", "und", "bb"]
    assert language_id.identify_languages(none, model, ["doc_id"]).count() == 0
    assert language_id.keep_known_languages(none.drop("node", "words", "run")).count() == 0


def test_rare_languages_are_languages(spark):
    """Invented languages: one in a thousand texts is in a rare one, and one language labels no text."""
    rng = random.Random(5)
    text = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(30))
    rows = [(i, text("abcde"), "aa", "s") for i in range(3000)] + [(i, text("жзийк"), "cc-X", "s") for i in range(3000, 3003)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)
    model = language_id.train_trigram_model(docs)
    assert model.languages == ["aa", "cc", "und"]
    assert language_id.keep_known_languages(docs).count() == len(rows)
    odd = [(1, text("жзийк"), None), (2, text("qkjhmlp"), "dd"), (3, text("qkjhmlp"), None), (4, text("qkjhmlp"), "aa"),
           (5, text("abcde"), "dd"), (6, None, "dd"), (7, "", None)]
    table = spark.createDataFrame(odd, "doc_id long, text string, lang string")
    found = {r.doc_id: r.language for r in language_id.identify_languages(table, model, ["doc_id"], "text", table.lang).collect()}
    assert found == {1: "cc", 2: "dd", 3: "und", 4: "und", 5: "aa", 6: "dd", 7: "und"}


def test_benchmark_items_are_found_in_quotation_marks(spark):
    """Invented items so short that no word, or only one, may differ."""
    items = [("short", "how many legs has a spider?"), ("medium", "(name) the town where the river that's in the song meets the sea")]
    around = ['{}', '"{}"', "so: «{}», he said", "“{}”", "*[{}]*", "「{}」.", "x ({}) y"]
    texts = [(f"{item} {k}", a.format(text)) for item, text in items for k, a in enumerate(around)]
    texts += [("other", "how many legs has - a spider"), ("mark", "“"), ("marks", "?! ..."), ("none", None)]
    docs = spark.createDataFrame(texts, "doc_id string, text string").repartition(2)
    found = decontaminate.find_benchmark_items(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in found} == {(f"{item} {k}", item, 0) for item, _ in items for k in range(len(around))}


def test_punctuation_around_words():
    """Against Python's own reading of the characters, on invented texts."""
    rng = random.Random(8)
    punctuation = lambda c: c in string.punctuation or unicodedata.category(c)[0] == "P"
    texts = ["".join(rng.choice("ab é«”」-. \n漢😀") for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    data = "".join(texts).encode()
    starts = np.cumsum([0, *(len(t.encode()) for t in texts)])
    bare = words.without_edge_marks(np.frombuffer(data, np.uint8), starts).tobytes()
    for text, a, b in zip(texts, starts, starts[1:]):
        expected = [w.strip("".join(filter(punctuation, w))) or w for w in words_of(text)]
        assert words_of(bare[a:b].decode()) == expected


def test_rows_without_an_id_of_their_own_are_judged_alone(spark):
    """Invented texts under missing and repeated ids: only the text at fault goes."""
    rng = random.Random(9)
    clean = [" ".join("".join(rng.choice("abcde") for _ in range(5)) for _ in range(30)) for _ in range(200)]
    noise, item = "qkjq hmlp " * 20, "vier kleine worte hier"
    docs = spark.createDataFrame([(None if i % 2 else 7, t, "aa", None) for i, t in enumerate(clean)]
                                 + [(i, t, None, None) for i in (None, 7) for t in (noise, f"{clean[0]} {item}")],
                                 "doc_id long, text string, lang string, source string").repartition(3)
    kept = [r.text for r in language_id.keep_known_languages(docs).collect()]
    assert noise not in kept and len(kept) == len(clean) + 2
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    assert sorted(r.text for r in decontaminate.drop_contaminated(docs, items).collect()) == sorted([*clean, noise, noise])


def test_site_lines_of_odd_pages(spark):
    """Made-up pages against a plain count: repeated rows, a very long page, and columns named like the result's."""
    rng = random.Random(10)
    pages = [(i % 150, rng.choice(["s", "t", None, "hot", "hot", "hot"]), "\n".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(9)))
             for i in range(200)] + [(500, "hot", "\n".join(f"line {k % 70_000}" for k in range(80_000)))]
    pages += pages[:20]
    schema = "page_id int, host string, text string, lines string, site string, dropped int, kept int"
    table = spark.createDataFrame([(*p, "x", "y", 1, 2) for p in pages], schema).repartition(4)
    totals, holding = Counter(host for _, host, _ in pages), Counter()
    for _, host, text in pages:
        holding.update((host, line) for line in set(text.split("\n")))
    expected = Counter()
    for i, host, text in pages:
        kept = [x for x in text.split("\n") if not (holding[host, x] >= 3 and holding[host, x] > 0.3 * totals[host])]
        expected[i, host, text.count("\n") + 1, text.count("\n") + 1 - len(kept), "\n".join(kept)] += 1
    found = line_dedup.drop_site_lines(table, "page_id", table.host, line_dedup.text_lines(table.text), max_share=0.3)
    assert Counter(map(tuple, found.collect())) == expected
    assert "Exchange hashpartitioning(site_key" not in found._jdf.queryExecution().executedPlan().toString()
    assert line_dedup.drop_site_lines(table.limit(0), "page_id", table.host, line_dedup.text_lines(table.text)).count() == 0

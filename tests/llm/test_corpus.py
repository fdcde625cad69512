"""Corpus operators against brute force on small made-up rows."""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from gapwatch.llm import chats, decontamination, language, near_duplicates, sharding, vector_search, warc
from gapwatch.llm.chat_template import Escaper, TemplateError, compile_template, parse
from gapwatch.llm.components import components
from gapwatch.session import fresh_dir

RANDOM = random.Random(5)
VOCABULARY = [f"w{i}" for i in range(300)]


def passage(n: int) -> list[str]:
    return [RANDOM.choice(VOCABULARY) for _ in range(n)]


def edited(words: list[str], changes: int) -> list[str]:
    words = list(words)
    for _ in range(changes):
        words[RANDOM.randrange(len(words))] = RANDOM.choice(VOCABULARY)
    return words


def near_copies() -> list[tuple[int, str | None]]:
    base, other = passage(120), passage(90)
    texts = [" ".join(edited(base, k % 7)) for k in range(40)] + [" ".join(edited(other, k % 4)) for k in range(12)]
    texts += [" ".join(base[:60] + passage(60)) for _ in range(10)] + [" ".join(passage(30)) for _ in range(20)]
    texts += ["One two", "one\ttwo", "one two three", "", "  \n", None, None, "É a b c d e", "é a b c d e", texts[0], texts[0].upper()]
    ids = list(range(len(texts)))
    RANDOM.shuffle(ids)
    return list(zip(ids, texts))


@pytest.mark.parametrize("block", [1024, 8])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)  # small blocks make families meet block by block
    rows, lower = near_copies(), str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component_id int").repartition(4)
    got = near_duplicates.near_duplicates(docs).collect()
    assert sorted(tuple(r) for r in got) == sorted((i, len(s), group[i]) for i, s in sets.items())


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_words_and_chunks(monkeypatch):
    text = "Abc " * 50 + "x" * 100 + " y " + "z" * 100
    whole = near_duplicates.word_hashes(text)
    monkeypatch.setattr(near_duplicates, "_CHUNK", 32)
    cut = near_duplicates.word_hashes(text)
    assert len(whole) == len(cut) == 53
    assert (whole[:50] == cut[:50]).all() and whole[51] == cut[51] and cut[50] != cut[52]


def test_components_of_a_long_path(spark):
    links = [(k, k + 1) for k in range(20)] + [(40, 30), (30, 35), (30, 30)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(21)} | {30: 30, 35: 30, 40: 30}


def test_contamination_matches_all_windows(spark):
    long, short = [passage(40), passage(13)], [passage(3)]
    items = [("a", " ".join(long[0])), ("b", " ".join(long[1])), ("c", "; ".join(short[0])), ("d", None), ("e", " .,"), ("f", " ".join(long[1]))]
    single, twelve = ["w7"], passage(12)
    items += [("g", "W7"), ("h", " ".join(twelve)), ("i", " ".join(short[0]))]
    texts = [passage(30) + long[0][5:25] + passage(9), long[0][:12] + passage(5), long[1], passage(4) + short[0] * 3, long[0][3:20] * 2, [],
             single * 5 + twelve + twelve[:11], ["w7x", "xw7"]]
    docs = [(i, ", ".join(t).upper()) for i, t in enumerate(texts)] + [(9, None)]
    windows: dict[tuple, set] = {}
    for name, words in zip("abcfghi", [*long, *short, long[1], single, twelve, short[0]]):
        size = min(13, len(words))
        for k in range(len(words) - size + 1):
            windows.setdefault(tuple(words[k:k + size]), set()).add(name)
    want = []
    for (i, _), words in zip(docs, [*texts, []], strict=True):
        hit, found = set(), set()
        for window, names in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit, found = hit | {*range(k, k + len(window))}, found | names
        want.append((i, len(words), len(hit), sorted(found)))
    got = decontamination.contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"))
    assert sorted(tuple(r) for r in got.collect()) == want
    none = decontamination.contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                         spark.createDataFrame([], "item_id string, text string"))
    assert {r.n_hit for r in none.collect()} == {0}


def test_nearest_matches_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "PASS_NUMBERS", 40)  # several passes over the base
    draw = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.integers(-9, 9, (300, 6)))]
    rows += [(300, rows[0][1]), (301, None), (302, [1, None, 2, 3, 4, 5]), (303, [1, 2]), (None, [0] * 6)]
    base = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(3)
    got = vector_search.nearest(base, base.where("vec_id % 20 = 0 or vec_id = 303"), 4).collect()
    whole = {i: np.array(v) for i, v in rows if i is not None and i < 301}
    want = []
    for q in range(0, 301, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:4]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in got) == want


def test_shards_are_even_and_gapless(spark):
    rows = [(i, "x" * (i * 37 % 500), "mine") for i in range(3000)] + [(5000, None, ""), (None, "é", "")]
    records = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    folder = fresh_dir(spark, "shards")
    sizes = sharding.slot_sizes(records)
    first = sharding.save_map(spark, sizes, 5, f"{folder}/map")
    got = sharding.write_shards(records, first, f"{folder}/out").collect()
    assert sorted(map(str, (r.doc_id for r in got))) == sorted(str(r[0]) for r in rows)
    load = [sum(r["size"] for r in got if r.shard == k) for k in range(5)]
    assert sum(load) == sum(len((r[1] or "").encode()) + 8 for r in rows) and max(load) - min(load) < 1000
    for k in range(5):
        assert sorted(r.slot for r in got if r.shard == k) == list(range(sum(r.shard == k for r in got)))
    empty = records.where("doc_id < 0")
    nothing = sharding.save_map(spark, sharding.slot_sizes(empty), 5, f"{folder}/none")
    assert sharding.write_shards(empty, nothing, f"{folder}/empty").count() == 0
    # A sixth shard takes slots over; few others move.
    before = {r.virtual_slot: r.shard for r in first.collect()}
    after = {r.virtual_slot: r.shard for r in sharding.save_map(spark, sizes, 6, f"{folder}/map", version=2).collect()}
    bytes_of = {r.virtual_slot: r.bytes for r in sizes.collect()}
    load = [sum(bytes_of.get(s, 0) for s, k in after.items() if k == shard) for shard in range(6)]
    assert max(load) < 1.05 * sum(load) / 6
    assert all(after[s] in (k, 5) for s, k in before.items())


def test_archives_give_every_record_a_member(spark):
    html = ["<p>same</p>", "<p>é\r\n\r\nWARC/1.0\r\n</p>\n", None, "", "<p>same</p>", "x" * 100_000]
    pages = spark.createDataFrame([(i, None if i == 3 else "http://a.example/\r\nb", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string").repartition(2)
    folder = fresh_dir(spark, "warc")
    warc.export_pages(pages, f"{folder}/streams")
    warc.normalize(spark, f"{folder}/streams", folder)
    first: dict[str, int] = {}
    want = []
    for i, text in enumerate(h or "" for h in html):
        first.setdefault(text, i)
        digest = base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        copy = first[text] != i
        want.append((f"<urn:page:{i}>", "revisit" if copy else "response", f"<urn:page:{first[text]}>" if copy else None,
                     len(text.encode()), digest, None if copy else text.encode()))
    got = warc.read_records(spark, folder).collect()
    assert sorted(tuple(None if v is None else bytes(v) if isinstance(v, bytearray) else v for v in r) for r in got) == want
    store, path = warc.locate(f"{folder}/records")
    for row in spark.read.parquet(f"{folder}/index").collect():
        with store.open_input_file(f"{path}/{row.file}") as f:
            f.seek(row.offset)
            assert gzip.decompress(f.read(row.length)).startswith(b"WARC/1.0\r\n")


def test_records_cut_short_are_refused():
    record = b"WARC/1.0\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert list(warc.records_of(iter([record[:9], record[9:] + record]))) == [record, record]
    with pytest.raises(ValueError):
        list(warc.records_of(iter([record[:-2]])))


def test_templates():
    render = compile_template(
        "{# note #}{% for m in ms %}{% if m.r == 'x' and not m.no %}{% generation %}{{ m.t | up }}{% endgeneration %}"
        "{% elif 'a' + 'b' == 'ab' %}[{{ m.t }}]{% else %}never{% endif %}{% endfor %}{{ '\\n' }}", {"up": str.upper})
    assert render(ms=[{"r": "x", "t": "a"}, {"r": "y"}, {"r": "x", "t": "b"}]) == ("A[]B\n", [(0, 1), (3, 4)])
    assert parse("{% if 1 == 2 %}a{% else %}b{% endif %}{{ 'c' + 'd' }}", {}) == [("text", "bcd")]
    for wrong in ("{% for x %}", "{{ a.__class__() }}", "{% if a %}", "{{ a | b }}", "{% endif %}", "{{ }}", "{% generation %}"):
        with pytest.raises(TemplateError):
            parse(wrong, {})


def test_escaping_is_reversible():
    escaper, parts = Escaper(chats.CONTROLS), ["<", "|", "\\", "s>", "/s>", "[", "INST]", "/INST]", "a"]
    for _ in range(3000):  # made-up attempts to write control strings
        text = "".join(RANDOM.choice(parts) for _ in range(RANDOM.randint(0, 9)))
        safe = escaper.apply(text)
        assert escaper.undo(safe) == text and not any(c in safe for c in chats.CONTROLS)


def test_conversations_come_back(spark):
    # Made-up turns: out of order, twice the same, null, and with control strings in them.
    turns = [(1, 1, "assistant", "<|end|> hi"), (1, 0, "user", "</s>[INST]"), (1, None, None, None), (2, 0, "user", ""),
             (1, 2, "assistant", "b"), (1, 2, "assistant", "b"), (3, 0, "assistant", None)]
    found = chats.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = found.select("conv_id", chats.read_turns(found.formatted).alias("turns"),
                       chats.read_generated(found.formatted, found.generated).alias("learned")).orderBy("conv_id").collect()
    assert [tuple(t) for t in got[0].turns] == [
        ("", ""), ("user", "</s>[INST]"), ("assistant", "<|end|> hi"), ("assistant", "b"), ("assistant", "b")]
    assert [r.learned for r in got] == ["<|end|> hibb", "", ""]


def test_languages_are_told_apart(spark):
    # Made-up words from syllables of four languages, two of each family.
    syllables = {"en": "th ing wh tion ly", "de": "sch ung ch keit pf", "fr": "eau ou eux ai é", "es": "ción rr ez ñ ll"}
    text = lambda lang, n: " ".join("".join(RANDOM.choices(syllables[lang].split() + ["an", "er", "i"], k=3)) for _ in range(n))
    rows = [(i, text(lang, 5 + i % 40), lang) for i, lang in enumerate([*syllables] * 60)]
    rows += [(900, None, "en"), (901, "12 %", "fr"), (902, text("de", 30), None), (903, "", None), (904, "½ 12² Ⅷ", None)]
    got = language.with_language(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    tested = [r for r in got if r.held_out and r.doc_id < 900]
    assert len(tested) > 20 and sum(r.lang == r.lang_pred for r in tested) > 0.95 * len(tested)
    assert {r.doc_id: r.lang_pred for r in got if r.doc_id >= 900} == {900: "und", 901: "und", 902: "de", 903: "und", 904: "und"}
    assert all(0 <= r.score <= 1 for r in got)


def test_without_languages_all_is_unknown(spark):
    rows = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert language.with_language(rows).first().lang_pred == "und"


def test_archives_are_dated_in_utc(spark):
    """The session's zone isn't UTC, the records' dates are."""
    folder = fresh_dir(spark, "dates")
    warc.export_pages(spark.createDataFrame([(1, "u", "h")], "page_id long, url string, html string"), folder)
    line = next(r.value for r in spark.read.text(folder).collect() if r.value.startswith("WARC-Date"))
    date = dt.datetime.strptime(line.strip(), "WARC-Date: %Y-%m-%dT%H:%M:%SZ")
    assert abs(date - dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)) < dt.timedelta(minutes=10)

"""Line deduplication, benchmark decontamination, URL filter and personal data, each against a plain version."""

import re

import pytest

from fieldbook.llm import decontaminate, line_dedup, pii, url_filter

SCHEMA = "doc_id bigint, text string, `row` string, at string"
SPACE = " \t\n\x0b\x0c\r"


def documents(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def test_repeated_lines_stay_in_the_first_document_only(spark):
    shared = "A line that many documents share"
    rows = [(i, f"own line number {i}\n{shared}\n  {shared.upper()}\t\nshort\nshort") for i in range(40)]
    rows += [(50, None), (51, ""), (52, "\n\n"), (53, shared), (54, "only here, only here\nonly here, only here")]
    first: dict = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            first.setdefault(line.strip(SPACE).lower(), doc)
    expected = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key := line.strip(SPACE).lower()) < 10 or first[key] == doc]
        expected[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    for batches in (1, 7):
        got = line_dedup.remove_repeated_lines(documents(spark, rows), batches=batches, fanout=2)
        assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept or "") for r in got.collect()} == expected


def test_later_batches_are_compared_with_merged_runs(spark, monkeypatch):
    levels = []
    add = line_dedup.LineRuns.repeated_lines

    def watched(runs, lines):
        levels.append([len(level) for level in runs.levels])
        return add(runs, lines)

    monkeypatch.setattr(line_dedup.LineRuns, "repeated_lines", watched)
    rows = [(i, f"own line number {i}\nthis line is held by pair {i % 20}") for i in range(40)]
    got = line_dedup.remove_repeated_lines(documents(spark, rows))
    assert {r.doc_id: r.n_dropped for r in got.collect()} == {i: int(i >= 20) for i in range(40)}
    assert levels[4] == [0, 1] and levels[-1] == [3, 1]


def test_no_lines_in_an_empty_table(spark):
    assert line_dedup.remove_repeated_lines(documents(spark, [])).count() == 0


def plain_overlap(rows, items, width=10):
    def words(text):
        return [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]

    out = {}
    for doc, text in rows:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            other = words(passage)
            size = min(width, len(other))
            windows = {tuple(other[i:i + size]) for i in range(len(other) - size + 1)} if size else set()
            for at in range(len(own) - size + 1):
                if tuple(own[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    found.add(str(item))
        out[doc] = (len(own), len(hit), sorted(found))
    return out


def test_benchmark_words_in_documents(spark):
    passage = " ".join(f"Word{i}" for i in range(25))
    items = [(1, passage), (2, "just three words"), (3, None), (4, "..."), (10, passage.upper() + " more"), (5, "la la la la la la la la la la la la")]
    rows = [(1, f"Before. {passage}, after"), (2, " ".join(passage.split()[3:13])), (3, " ".join(passage.split()[3:12])), (4, None), (5, ""),
            (6, "here are JUST three, words; just three words"), (7, "la " * 5000), (8, "été " + passage[:90]), (9, "just three")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    expected = plain_overlap(rows, items)
    for limit in (2_000_000, 0):  # broadcast and shuffled
        got = decontaminate.contamination(documents(spark, rows), benchmark, broadcast_windows=limit)
        assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in got.collect()} == expected
    clean = decontaminate.drop_contaminated(documents(spark, rows), benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == sorted(d for d, e in expected.items() if not e[1])


def test_an_empty_benchmark_hits_nothing(spark):
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    got = decontaminate.contamination(documents(spark, [(1, "some words")]), benchmark).collect()
    assert [(r.n_words, r.n_hit, r.item_ids) for r in got] == [(2, 0, [])]


@pytest.fixture(scope="module")
def verdicts(spark):
    urls = ["https://a.EXAMPLE.org/es/1", "http://example.org/en/12", "http://example.org/fr", "http://myexample.com/de/1", "http://x.com/fr/?a=/de/",
            "no scheme", None, "", "http://", "https://casino.example.net/en/5", "https://museum.example.net/en/5", "a://b://c/d#e"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    got = url_filter.judge(pages, url_filter.train(url_filter.starter_urls(spark)), url_filter.RULES)
    return {urls[r.page_id]: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}


def test_url_rules_and_classifier(verdicts):
    assert verdicts["https://a.EXAMPLE.org/es/1"] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert verdicts["http://example.org/en/12"] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert verdicts["http://example.org/fr"] == ("example.org", "/fr", "org/", "allow")
    assert verdicts["http://myexample.com/de/1"] == ("myexample.com", "/de/1", "com/de/", "block")
    assert verdicts["http://x.com/fr/?a=/de/"] == ("x.com", "/fr/", "com/fr/", "allow")
    assert verdicts["a://b://c/d#e"][:2] == ("b:", "//c/d")
    assert verdicts["https://casino.example.net/en/5"][2:] == (None, "block")
    assert verdicts["https://museum.example.net/en/5"][2:] == (None, "allow")
    for url in ("no scheme", None, ""):
        assert verdicts[url] == ("", "", None, "allow")


# All addresses and numbers below are made up for the test.
def plain_spans(text):
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    checks = [lambda t: True, pii.is_ip, pii.is_card, pii.is_phone]
    return sorted((m.start(), kind, m.end()) for kind, (p, ok) in enumerate(zip(patterns, checks)) for m in re.finditer(p, text) if ok(m[0]))


@pytest.mark.parametrize("text", [
    "write to a.b+c@mail.example.org, or x@y or @z.de or a@b.c@d.e.f", "1.2.3.4.5.6.7.8 and 300.1.1.1 and 0010.1.1.255", "4111 1111 1111 1111 and 4111-1111-1111-1112",
    "+49 (30) 1234-5678 +1 +12345678901234567", "ünï +33 1 23 45 67 89\n10.0.0.1", "", "a@@b.c a@b..c 4111111111111111 4111111111111111",
])
def test_strict_spans_equal_the_plain_patterns(text):
    assert pii.base_spans(text) == plain_spans(text)


def test_base_spans_stay_and_missed_numbers_are_added(spark):
    rows = [(i, f"Call +49 30 {1000000 + 7919 * i} or mail user{i}@example.org, invoice {i * 31}-{i * 17} of 2021-03-{i % 28 + 1:02d}.") for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, "nothing here")]
    frame = documents(spark, rows)
    found = {r.doc_id: r for r in pii.personal_spans(frame, pii.train(frame)).collect()}
    assert len(found) == len(rows)
    for doc, text in rows:
        base = [(s.start, pii.KINDS.index(s.kind), s.end) for s in found[doc].base]
        assert base == plain_spans(text or "")
        assert set(found[doc].base) <= set(found[doc].spans)
    assert not found[1000].spans and not found[1002].spans


def test_numbers_in_everyday_forms_are_found(spark):
    # Made-up numbers; the cards are the usual test number.
    rows = [(i, f"Call +49 171 {1000000 + 7919 * i} or pay by card 4111 1111 1111 1111, invoice {i * 31}-{i * 17}, order {20210000000 + i * 7717}.") for i in range(300)]
    wanted = {1000: ("phone", "01715551234"), 1001: ("phone", "0171 555 1234"), 1002: ("card", "4111.1111.1111.1111")}
    rows += [(doc, f"Please use {'my phone' if kind == 'phone' else 'the card'} {number} today") for doc, (kind, number) in wanted.items()]
    frame = documents(spark, rows)
    found = {r.doc_id: r.spans for r in pii.personal_spans(frame, pii.train(frame)).collect()}
    text = dict(rows)
    for doc, expected in wanted.items():
        assert [(s.kind, text[doc][s.start:s.end]) for s in found[doc]] == [expected]
    assert not any("order" in text[d][s.start - 6:s.start] for d in range(300) for s in found[d])

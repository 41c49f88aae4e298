"""Language-model data operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from locuslake.llm import (archives, decontamination, extraction, mixing, near_duplicates, quality, queries, repeated_text,
                           sanitising, storage, toxicity)
from locuslake.llm.decision_lists import learn_decision_list
from locuslake.session import scratch_path

DOCUMENTS = "doc_id bigint, text string, source string, n_words string, row string"
WORDS = [f"w{i}" for i in range(400)]


def stored(spark, rows, schema):
    """The rows as a table read from storage, as the operators ask for."""
    path = scratch_path(spark, "test")
    spark.createDataFrame(rows, schema).write.parquet(path)
    return spark.read.parquet(path)


def sentence(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, near copies, a shared passage, a long text, and null, empty and repeated rows."""
    rng = random.Random(4)
    base, passage = sentence(rng, 120), sentence(rng, 70)
    texts = [base, base, base.replace(base.split()[60], "other", 1), passage + " " + sentence(rng, 60),
             sentence(rng, 50) + "\n" + passage, sentence(rng, 9000), None, "", "  \n ", "two words", "two words"]
    texts += [" ".join("x" if i == k else w for i, w in enumerate(base.split())) for k in range(0, 120, 9)]
    rows = [(i, t, ["b", "a", None][i % 3], "clash", "clash") for i, t in enumerate(texts)]
    rows += [rows[0], (None, "a text without a key " * 20, None, None, None)]
    return stored(spark, rows, DOCUMENTS)


@pytest.fixture(scope="module")
def nothing(spark):
    return stored(spark, [], DOCUMENTS)


def test_repeated_text_matches_a_scan_of_all_windows(documents, nothing):
    rows = {(r.doc_id, r.text or "") for r in documents.collect()}
    seen, expected = set(), {}
    for doc, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        data = text.encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            window = data[start:start + 100]
            if window in seen:
                gone[start:start + 100] = b"\1" * 100
            seen.add(window)
        expected[doc] = bytes(b for b, g in zip(data, gone) if not g)
    result = repeated_text.remove_repeats(documents).collect()
    assert len(result) == documents.count()
    assert all(bytes(r.kept) == expected[r.doc_id] and r.n_bytes - r.n_removed == len(r.kept) for r in result)
    assert repeated_text.remove_repeats(nothing).count() == 0


def test_crowded_anchors_give_the_same_result(documents, monkeypatch):
    usual = {(r.doc_id, r.kept_sha256) for r in repeated_text.remove_repeats(documents).collect()}
    monkeypatch.setattr(repeated_text, "MAX_SHARED", 1)
    assert {(r.doc_id, r.kept_sha256) for r in repeated_text.remove_repeats(documents).collect()} == usual


@pytest.mark.parametrize("crowded", [near_duplicates.CROWDED, 2])
def test_near_duplicates_match_all_pairs(documents, monkeypatch, crowded):
    monkeypatch.setattr(near_duplicates, "CROWDED", crowded)

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    rows = [(r.doc_id, shingles(r.text)) for r in documents.collect()]
    name = [doc for doc, _ in rows]
    for _ in rows:  # the smallest key spreads along links
        for i, (_, a) in enumerate(rows):
            for j, (_, b) in enumerate(rows):
                if a and b and 100 * len(a & b) >= 90 * len(a | b) and name[i] is not None and name[j] is not None:
                    name[i] = name[j] = min(name[i], name[j])
    found = near_duplicates.link_documents(documents, width=3, percent=90).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id or -1) for r in found) == sorted(
        (doc or -1, len(s), n or -1) for (doc, s), n in zip(rows, name))


def test_one_document_of_each_group_stays(documents, nothing):
    kept = near_duplicates.keep_one_of_each(documents, width=3, percent=90)
    assert kept.columns == documents.columns
    firsts = near_duplicates.link_documents(documents, width=3, percent=90).where("first")
    assert kept.count() == firsts.count() < documents.count()
    assert near_duplicates.keep_one_of_each(nothing).count() == 0


def test_decontamination_matches_window_by_window(spark, documents, nothing):
    long = documents.where("doc_id = 5").first().text.split()
    items = [(1, " ".join(long[100:125])), (2, "Two  WORDS!"), (10, None), (3, ""), (None, " ".join(long[:11])),
             (1, " ".join(long[-10:]))]
    benchmark = stored(spark, items, "item_id bigint, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    result = {r.doc_id: r for r in decontamination.contamination_report(documents, benchmark).collect()}
    for doc in documents.collect():
        mine, hit, found = words(doc.text), set(), set()
        for item, text in items:
            theirs = words(text)
            n = min(10, len(theirs))
            windows = {tuple(theirs[i:i + n]) for i in range(len(theirs) - n + 1)} if n else set()
            for i in range(len(mine) - n + 1):
                if tuple(mine[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= {str(item)} - {"None"}
        got = result[doc.doc_id]
        assert (got.n_words, got.n_hit, got["items"]) == (len(mine), len(hit), sorted(found))
    assert decontamination.remove_contaminated(nothing, benchmark).columns == nothing.columns
    assert decontamination.remove_contaminated(documents, benchmark.where("false")).count() == documents.count()


def test_apportionment_follows_the_highest_quotients():
    votes = np.array([53, 24, 23, 0, 7.5])
    won = np.zeros(5, int)
    for seats in range(1, 60):
        won[np.argmax(votes / (2 * won + 1))] += 1
        assert mixing.apportion(votes, seats).tolist() == won.tolist()


def test_mix_comes_near_its_targets(documents, nothing):
    rows = mixing.mixing_report(documents).collect()
    for target in {r.target for r in rows}:
        taken = sum(r.taken for r in rows if r.target == target)
        assert abs(taken - target) <= 2 * mixing.BLOCK_WORDS
    assert all(0 <= r.taken <= 3 * r.size for r in rows) and len(rows) == documents.count()
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == [*documents.columns, "copy"]
    texts = {(r.doc_id, r.text) for r in documents.collect()}
    found = mixed.collect()
    assert all((r.doc_id, r.text) in texts and r.text.split() and 1 <= r.copy <= 3 for r in found)
    sources = {(r.doc_id, r.text): r.source for r in documents.collect()}
    for name in set(sources.values()):
        own = [r for r in rows if r.doc_id in {doc for (doc, _), source in sources.items() if source == name}]
        words = sum(len(r.text.split()) for r in found if r.source == name)
        assert abs(words - own[0].target) <= max(r.size for r in own) / 2 + mixing.BLOCK_WORDS
    assert mixing.mix_documents(nothing).count() == 0


def test_archives_survive_damage(spark):
    pages = stored(spark, [(1, "http://a.example", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c.example", None),
                           (4, "http://d.example", "x" * 200_000), (4, "http://d.example", "x" * 200_000)],
                   "page_id bigint, url string, html string").coalesce(1)
    path = scratch_path(spark, "archive")
    archives.write_archives(pages, path)
    records = archives.read_archives(spark, path).collect()
    assert sorted((r.record_type, r.payload_bytes) for r in records) == [
        ("response", 0), ("response", 9), ("response", 200_000), ("revisit", 9), ("revisit", 200_000)]
    whole = spark.read.format("binaryFile").load(path).orderBy(F.desc("length")).first().content
    first = list(archives.salvage(bytes(whole)))
    damaged = bytearray(whole)  # deliberately corrupted: the middle of the second record
    at = first[1]["offset"] if first[1]["length"] > 25 else first[2]["offset"]
    damaged[at + 30:at + 40] = b"\0" * 10
    found = list(archives.salvage(b"noise" + bytes(damaged)))
    gaps = [r for r in found if "problem" in r]
    assert len(gaps) == 2 and sum("record_id" in r for r in found) == sum("record_id" in r for r in first) - 1
    assert sum(r["length"] for r in found) >= len(gaps)
    plain = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    assert [r.get("payload") for r in archives.salvage(plain + b"??" + plain)] == [b"ok", None, b"ok"]


def test_records_around_damage_in_one_gzip_member_are_kept():
    rng = random.Random(9)
    payloads = [rng.randbytes(3000).hex().encode() for _ in range(40)]
    records = [b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(p), p) for p in payloads]

    def kept(archive):
        return [r["payload"] for r in archives.salvage(archive) if "problem" not in r]

    # Deliberately corrupted: one record's length, a download that was cut, and zeros in the compressed bytes.
    broken = [r.replace(b"Length: 6", b"Length: 7") if i == 5 else r for i, r in enumerate(records)]
    assert kept(gzip.compress(b"".join(broken))) == payloads[:5] + payloads[6:]
    whole = gzip.compress(b"".join(records))
    assert kept(whole[:len(whole) // 2]) == payloads[:len(kept(whole[:len(whole) // 2]))]
    assert 18 <= len(kept(whole[:len(whole) // 2])) <= 20
    zeros = bytearray(whole)
    zeros[len(whole) // 2:len(whole) // 2 + 2000] = bytes(2000)
    found = kept(bytes(zeros) + gzip.compress(records[0]))
    assert found[:18] == payloads[:18] and found[-1] == payloads[0]


def test_personal_data_matches_the_plain_patterns(spark, nothing):
    # Invented addresses and numbers; the card numbers only have a valid check digit.
    texts = ["é a.b+c@x-y.example.org, 10.0.0.255 or 10.0.0.256", "4111 1111-1111 1111 and 4111 1111 1111 1112", None, "",
             "+49 (30) 1234-5678 +1 2", "1.2.3.4.5.6.7.8 a@b.c_d@e.f 4111 1111 1111 1111@z.example", "7" * 5000 + "@" * 50]
    docs = stored(spark, [(i, t, "s", "", "") for i, t in enumerate(texts)], DOCUMENTS)
    found = {r.doc_id: [(s.kind, s.value) for s in r.base] for r in sanitising.personal_spans(docs).collect()}
    assert found[0] == [("email", "a.b+c@x-y.example.org"), ("ip", "10.0.0.255")]
    assert found[1] == [("card", "4111 1111-1111 1111")] and found[2] == found[3] == []
    assert found[4] == [("phone", "+49 (30) 1234-5678")]
    assert found[5] == [("email", "a@b.c"), ("email", "_d@e.f"), ("email", "1111@z.example"), ("ip", "1.2.3.4"),
                        ("ip", "5.6.7.8"), ("card", "4111 1111 1111 1111")]
    clean = {r.doc_id: r.text for r in sanitising.sanitise(docs).collect()}
    assert clean[0] == "é [EMAIL], [IP] or 10.0.0.256" and clean[2] is None and clean[5].endswith("[EMAIL]")
    assert sanitising.sanitise(nothing).columns == nothing.columns


def test_terms_that_give_an_entity_away_are_found(spark):
    rng = random.Random(1)
    rows = [(i, f"{sentence(rng, 20)} Quillfeather q@mail.example {sentence(rng, 20)}", "s", "", "") for i in range(4)]
    rows += [(i, sentence(rng, 40), "s", "", "") for i in range(4, 200)]
    added = {r.doc_id: [s.value for s in r.added] for r in sanitising.personal_spans(stored(spark, rows, DOCUMENTS)).collect()}
    assert all(added[i] == (["Quillfeather"] if i < 4 else []) for i in range(200))


def test_names_in_fixed_signatures_and_far_from_the_address_are_found(spark):
    rng = random.Random(5)  # invented names and addresses
    texts = [f"{sentence(rng, 30)}\nOrla Quill, orla@one.example" for _ in range(6)]
    texts += [f"Tamsin {sentence(rng, 30)} t{i}@two.example {sentence(rng, 9)}" for i in range(6)]
    texts += [f"{sentence(rng, 30)} copied Brannock b@three.example"] * 6 + [sentence(rng, 40) for _ in range(300)]
    docs = stored(spark, [(i, text, "s", "", "") for i, text in enumerate(texts)], DOCUMENTS)
    added = {r.doc_id: [s.value for s in r.added] for r in sanitising.personal_spans(docs).collect()}
    expected = [["Orla", "Quill"]] * 6 + [["Tamsin"]] * 6 + [[]] * 306
    assert [added[i] for i in range(len(texts))] == expected


def test_rows_stay_together_when_files_are_split_anew(spark, monkeypatch):
    """Each table is planned with another number of splits than the one before."""
    rng = random.Random(8)
    texts = [f"{sentence(rng, 40)} Quillfeather q@mail.example {sentence(rng, 40)}" for _ in range(6)] + [sentence(rng, 80) for _ in range(90)]
    rows = [(i, text, "s", "", "") for i, text in enumerate(texts + texts[:48])]
    rng.shuffle(rows)
    path = scratch_path(spark, "test")
    spark.createDataFrame(rows, DOCUMENTS).repartition(12).write.parquet(path)
    docs, calls = spark.read.parquet(path), []

    def resplit(session, label):
        calls.append(label)
        session.conf.set("spark.sql.files.minPartitionNum", (1, 12, 5)[len(calls) % 3])
        return scratch_path(session, label)

    monkeypatch.setattr(storage, "scratch_path", resplit)
    try:
        kept = near_duplicates.keep_one_of_each(docs)
        resplit(spark, "")
        assert sorted(r.doc_id for r in kept.collect()) == list(range(96))
        spans = sanitising.personal_spans(docs)
        resplit(spark, "")
        assert {r.doc_id for r in spans.collect() if r.added} == {r[0] for r in rows if "Quillfeather" in r[1]}
        archive = scratch_path(spark, "archive")
        archives.write_archives(docs.withColumnsRenamed({"doc_id": "page_id", "source": "url", "text": "html"}), archive)
        records = archives.read_archives(spark, archive).collect()
        stored_ids = {r.record_id for r in records if r.record_type == "response"}
        assert len(stored_ids) == 96 and {r.refers_to for r in records} - {None} <= stored_ids
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_decision_list_finds_the_rule_on_held_out_rows():
    rng = np.random.default_rng(3)
    values = {"a": rng.random(3000), "b": rng.random(3000)}
    poor = (values["a"] > 0.7) & (values["b"] < 0.4)
    rules = learn_decision_list({k: v[:1500] for k, v in values.items()}, poor[:1500])
    assert (rules.predict({k: v[1500:] for k, v in values.items()}) == poor[1500:]).mean() > 0.97
    assert learn_decision_list(values, np.zeros(3000, bool)).rules == ()


def test_quality_counts_and_filter(spark, documents, nothing):
    assert quality.text_counts("a b c a b c\n\n$a b\n$a b\n ") == {
        "n_words": 10, "word_chars": 12, "n_symbols": 2, "n_dup_lines": 1, "n_repeat_words": 6, "n_lines": 3, "n_capital_words": 0}
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id bigint, quality int")
    kept = quality.keep_good_documents(documents, labels)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} >= {0, 1, 2, 3, 4, 5}
    assert quality.keep_good_documents(nothing, labels).count() == 0


def test_severity_on_held_out_texts(spark, nothing):
    rng = random.Random(2)  # "grr" and "bah" are stand-ins for insults
    rows = [(i, " ".join([sentence(rng, 30)] + rng.sample(["grr", "bah", "tsk", "pfft"], i % 5)), "s", "", "") for i in range(400)]
    docs = stored(spark, rows, DOCUMENTS)
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(200)], "doc_id bigint, toxic int")
    model = toxicity.fit_severity(docs, labels)
    found = [r for r in toxicity.severity_report(docs, model).collect() if r.doc_id >= 200]
    assert all(r.toxic == (r.doc_id % 5 > 0) for r in found) and list(model.thresholds) == sorted(model.thresholds)
    mean = [np.mean([r.severity for r in found if r.doc_id % 5 == k]) for k in range(5)]
    assert mean == sorted(mean)
    assert toxicity.fit_severity(nothing, labels).weights == {}


def test_fitted_likelihood_has_no_better_neighbour():
    random = np.random.default_rng(5)
    held = random.random((400, 6)) < 0.3
    grades = np.digitize(held @ np.array([2.0, 1.0, 0.5, 0.0, -1.0, 0.2]) + random.logistic(size=400), [1.0, 2.5])
    rows, columns = np.nonzero(held)
    weights, thresholds = toxicity.fit_cumulative_link(rows, columns, held.shape, grades)

    def likelihood(weights, thresholds):
        borders = 1 / (1 + np.exp(-(np.concatenate([[-np.inf], thresholds, [np.inf]])[:, None] - held @ weights)))
        chance = borders[grades + 1, np.arange(400)] - borders[grades, np.arange(400)]
        share = np.where(grades > 0, (grades == 0).sum() / (grades > 0).sum(), 1.0)
        return (share / share.sum()) @ np.log(chance) - toxicity.RIDGE / 2 * weights @ weights

    best = likelihood(weights, thresholds)
    for place in range(8):
        for change in (-0.05, 0.05):
            moved = np.concatenate([weights, thresholds])
            moved[place] += change
            assert likelihood(moved[:6], moved[6:]) < best


def test_rare_toxic_terms_count_beside_a_common_one(spark):
    rng = random.Random(6)  # "grr" and "zut" are stand-ins for insults, "zut" in a rarer language
    words = {i: "zut" if i % 100 == 0 else "grr" if i % 5 == 0 else "" for i in range(1600)}
    docs = stored(spark, [(i, f"{sentence(rng, 20)} {word}", "s", "", "") for i, word in words.items()], DOCUMENTS)
    labels = spark.createDataFrame([(i, int(words[i] != "")) for i in range(1000)], "doc_id bigint, toxic int")
    found = toxicity.severity_report(docs, toxicity.fit_severity(docs, labels)).where("doc_id >= 1000").collect()
    assert all(r.toxic == (words[r.doc_id] != "") for r in found)


def test_main_text_leaves_the_surroundings_out():
    html = """<html><head><title>t</title></head><body><nav><a href=x>menu</a></nav><div class="cookie-notice">Accept this long
        notice about cookies please</div><article><h1>Head &amp; line</h1><p>A long paragraph with <b>bold</b>
        words in it.<p>Short.</p><aside>Related</aside></article><div id="comments"><p>First comment of a reader</p></div>
        <form>Name</form><script>var a = "<p>no</p>";</script><footer>Imprint</footer>"""
    assert extraction.main_text(html) == "Head & line\nA long paragraph with bold words in it.\nShort."
    assert extraction.main_text("") == extraction.main_text("<nav>only a menu") == ""


def test_layout_wrappers_named_after_a_sidebar_keep_their_article():
    text = "A long paragraph of the article, with many words in it and no links at all."
    side = '<div class="sidebar"><p>Other things to read</p></div>'
    for inside in (f"<article><p>{text}</p></article>", f"<p>{text}</p>"):
        for name in ("content-sidebar-wrap", "page has-sidebar"):
            assert extraction.main_text(f'<body><div class="{name}">{inside}{side}</div></body>') == text
    comments = '<div id="comments"><article class="comment"><p>A reader</p></article></div>'
    assert extraction.main_text(f"<article><p>{text}</p></article>{comments}") == text


def test_long_addresses_and_many_addresses_end_soon(spark):
    # Texts made up to be hard to search: one endless domain, endless digits, and thousands of addresses.
    rows = [(1, "a@b" + ".c" * 50_000), (2, "4" * 100_000 + "@"), (3, " ".join(f"u{i}@x.org" for i in range(16_000)))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r.base for r in sanitising.personal_spans(docs).collect()}
    assert [(s.start, s.end) for s in found[1]] == [(0, 100_003)] and found[2] == []
    expected = [m.span() for m in re.finditer(r"\S+", rows[2][1])]
    assert [(s.start, s.end) for s in found[3]] == expected


def test_unknown_sections_and_forms_do_not_hide_the_article():
    assert extraction.main_text("<p>hello there my friends</p><![foo[ x ]]><p>more words follow here</p>") == (
        "hello there my friends\nmore words follow here")
    page = "<form><nav>menu</nav><article><p>The article is here and long enough.</p></article></form>"
    assert extraction.main_text(page) == "The article is here and long enough."


def test_short_blocks_between_and_after_paragraphs_stay():
    long = "A paragraph with a good many words that tells the reader what the page is about. " * 3
    items = [f"item {i}" for i in range(6)]
    menu = "<ul>" + "".join(f"<li><a href='/{i}'>Go {i}</a></li>" for i in range(9)) + "</ul>"
    listed = "<ul>" + "".join(f"<li>{item}</li>" for item in items) + "</ul>"
    page = f"<body>{menu}<div><p>{long}</p>{listed}<p>{long}</p><blockquote>Short.</blockquote><div>The end.</div></div>{menu}</body>"
    assert extraction.main_text(page) == "\n".join([long.strip(), *items, long.strip(), "Short.", "The end."])
    page = f"<body>{menu}<div><div>{long}</div><div>Short.</div><div>{long}</div></div>{menu}</body>"
    assert extraction.main_text(page) == "\n".join([long.strip(), "Short.", long.strip()])


def test_names_hide_only_adverts_among_the_paragraphs_of_an_article():
    page = "<article><p>One.</p><p class='social'>Two.</p><p class='advert'>Buy.</p><div class='comments'>Me first.</div></article>"
    assert extraction.main_text(page) == "One.\nTwo."


@pytest.mark.parametrize("piece", ["<a ", "<!--", "<!-- > ", "</", "<![", "<div>"])
def test_tags_without_end_take_no_time(piece):
    start = time.monotonic()
    assert extraction.main_text("<p>hello</p>" + piece * 30_000).startswith("hello")
    assert time.monotonic() - start < 10


def test_records_of_other_writers_are_read():
    body, chunked = b"<p>made up</p>", b"5\r\n<p>ma\r\n9;x=1\r\nde up</p>\r\n0\r\n\r\n"
    sha1, sha256 = hashlib.sha1(body), hashlib.sha256(body)

    def record(digest, sent=body, coding="", length=None):
        block = f"HTTP/1.1 200 OK\r\nServer: x\r\n{coding}\r\n".encode() + sent
        return (f"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nWARC-Payload-Digest: {digest}\r\n"
                f"Content-Length: {length or len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"

    coding = "Transfer-Encoding: chunked\r\n"
    good = [record(f"sha1:{base64.b32encode(sha1.digest()).decode().lower()}"), record(f"SHA1:{sha1.hexdigest()}"),
            record(f"sha-256:{sha256.hexdigest()}"), record("blake9:abc"), record(f"sha1:{sha1.hexdigest()}", chunked, coding),
            record(f"sha1:{hashlib.sha1(chunked).hexdigest()}", chunked, coding)]
    found = list(archives.salvage(b"".join(good)))
    assert [r.get("payload") for r in found] == [body] * 6
    assert {r["payload_digest"] for r in found} == {base64.b32encode(sha1.digest()).decode()}
    for bad in (record("sha256:00"), record("x:y", length="\u00b2"), record("x:y", length="9" * 5000)):
        found = list(archives.salvage(good[0] + bad + good[1]))
        assert ["problem" in r for r in found] == [False, True, False]


def test_archived_pages_are_all_read_back(spark, tmp_path):
    pages = [(1, "u", "<p>a</p>"), (2, "u", None), (3, None, "<p>a</p>"), (4, "u", "")]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in queries.page_archive(spark, str(tmp_path)).collect()}
    assert found == {1: (8, "response", None), 2: (0, "response", None), 3: (8, "revisit", 1), 4: (0, "revisit", 2)}

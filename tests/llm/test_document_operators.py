"""Text operators on small rows with nulls, empty and repeated texts, empty tables and clashing columns.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from editpulse.llm import exact_copies, language, main_text, mixing, personal_data, perplexity, quotations, similarity_join, subwords, toxicity
from editpulse.llm.personal_data_examples import EXAMPLES

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), subwords.MODEL_FILE)
# Columns that share names with those the operators add themselves.
SCHEMA = "doc_id long, text string, lang string, source string, digest int, node int, n int, size int, score int, bucket int, kept int"
ENGLISH = "the quick brown fox jumps over the lazy dog while other animals watch it from the edge of the forest".split()
GERMAN = "der schnelle braune Fuchs springt über den faulen Hund und alle anderen Tiere schauen vom Waldrand zu".split()


def table(spark, rows):
    return spark.createDataFrame([(*row, *[None] * (11 - len(row))) for row in rows], SCHEMA)


def prose(words, n, seed):
    chance = random.Random(seed)
    return " ".join(chance.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    long_text = prose(ENGLISH, 400, 1)
    rows = [(i, prose(GERMAN if i % 3 == 0 else ENGLISH, 60, i), "de" if i % 3 == 0 else "en", f"s{i % 4}") for i in range(60)]
    rows += [(100, long_text, "en", "s0"), (101, long_text.upper(), "en", None), (102, long_text + " and more", None, "s1")]
    rows += [(103, None, "en", "s1"), (104, "", None, None), (105, "!!! 123", "de", "s2"), (106, "three words only", "en", "s2"), (107, "Three words only", "en", "s2")]
    return table(spark, rows)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_exact_copies(docs):
    got = by_id(exact_copies.mark_copies(docs))
    assert len(got) == docs.count()
    assert (got[100].keep_id, got[100].kept, got[100].group_size) == (101, False, 2)
    assert (got[103].keep_id, got[104].kept, got[103].group_size) == (104, True, 2)
    assert got[106].text_sha256 == got[107].text_sha256 == hashlib.sha256(b"three words only").hexdigest()
    assert got[102].keep_id == 102


def test_similar_documents(docs):
    got = by_id(similarity_join.similar_documents(docs))
    assert {got[i].component_id for i in (100, 101, 102)} == {100}
    assert (got[103].n_shingles, got[103].component_id, got[104].component_id) == (0, 103, 104)
    assert (got[106].n_shingles, got[107].component_id) == (1, 106)
    assert all(got[i].component_id == i for i in range(60))


def test_similar_documents_equal_brute_force_in_a_group_with_many_near_copies(spark):
    chance = random.Random(5)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(120):
        words = list(base)
        for _ in range(chance.randrange(4)):
            words[chance.randrange(60)] = f"x{chance.randrange(30)}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(56)} for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = by_id(similarity_join.similar_documents(table(spark, list(enumerate(texts))), with_links=True))
    assert [got[i].component_id for i in range(len(texts))] == root
    different = {frozenset(s) for s in sets}
    links = [sum(s != other and 100 * len(s & other) >= 75 * len(s | other) for other in different) for s in sets]
    assert [got[i].n_links for i in range(len(texts))] == links and max(links) > 20


def test_languages_and_mixed_spans(spark, docs):
    model = language.train(docs)
    mixed = " ".join(ENGLISH + GERMAN)
    rows = table(spark, [(1, mixed), (2, " ".join(GERMAN)), (3, None), (4, "123 !"), (5, "")])
    got = by_id(language.label_languages(rows, model))
    assert [s.lang for s in got[1].spans] == ["en", "de"]
    assert mixed[got[1].spans[1].start :].startswith("der schnelle")
    assert (got[2].lang_pred, got[2].score) == ("de", 1.0)
    assert {got[i].lang_pred for i in (3, 4, 5)} == {"und"}


def test_best_language_path_equals_viterbi():
    chance = np.random.default_rng(3)
    counts = np.array([0, 7, 1, 40, 0, 25])
    scores = chance.normal(0, 12, (counts.sum(), 3))
    path, at = language.best_path(scores, counts), 0
    for n in counts[counts > 0]:
        own, found = scores[at : at + n], path[at : at + n]
        best = language._viterbi(own, language.SWITCH_PENALTY)
        cost = lambda p: own[np.arange(n), p].sum() - language.SWITCH_PENALTY * (p[1:] != p[:-1]).sum()
        assert np.isclose(cost(found), cost(best))
        at += n


def test_toxicity_finds_marked_texts_it_has_not_seen(spark, docs):
    rows = [(i, prose(ENGLISH, 50, i) + (" idiot scum" if i % 4 == 0 else "") + " end", "en") for i in range(400)]
    labelled = table(spark, rows).selectExpr("doc_id", "text", "lang", "int(doc_id % 4 = 0) AS toxic")
    languages = language.train(docs)
    model = toxicity.train(labelled.where("doc_id < 300"), languages)
    got = by_id(toxicity.score_toxicity(table(spark, [*rows[300:], (900, None), (901, "")]), languages, model))
    assert sum(got[i].predicted == (i % 4 == 0) for i in range(300, 400)) >= 95
    assert got[900].predicted == got[901].predicted == 0


def test_toxicity_keeps_little_but_the_texts_on_disk(spark, docs, monkeypatch):
    rows = table(spark, [(i, f"text {i}" + " scum" * (i % 4 == 0), "en") for i in range(80)])
    sent, broadcast = [], type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda *args: sent.append(broadcast(*args)) or sent[-1])
    languages = language.train(docs)
    model = toxicity.train(rows.selectExpr("doc_id", "text", "int(doc_id % 4 = 0) AS toxic"), languages)
    assert toxicity.score_toxicity(rows, languages, model).count() == 80
    files = [x._path for x in sent]
    assert len(files) > 3 and sum(os.path.getsize(x) for x in files if os.path.exists(x)) < 8 << 20


def test_toxicity_learns_from_every_labelled_text(spark, tmp_path, monkeypatch):
    ids = spark.range(9000).selectExpr("id AS doc_id")
    ids.selectExpr("doc_id", "concat('text ', doc_id) AS text", "'en' AS lang", "'web' AS source").write.parquet(f"{tmp_path}/documents.parquet")
    ids.selectExpr("doc_id", "int(doc_id % 50 = 0) AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    given, train = [], toxicity.train
    monkeypatch.setattr(toxicity, "train", lambda labelled, languages: given.append(labelled) or train(labelled, languages))
    counted, score_counts = [], toxicity._score_counts
    monkeypatch.setattr(toxicity, "_score_counts", lambda *args: counted.append(score_counts(*args)) or counted[-1])
    assert toxicity.document_toxicity(spark, str(tmp_path)).count() == 9000
    expected = ids.where("crc32(string(doc_id)) % 5 <> 0").count()
    assert given[0].count() == counted[0]["texts"].sum() == expected


def test_mix_stays_close_to_targets(spark):
    rows = [(i, prose(ENGLISH, 100, i), None, "big" if i % 3 else f"s{i % 2}") for i in range(600)] + [(900, None, None, None), (901, "x y", None, None)]
    first, again = (by_id(mixing.mix_sources(table(spark, rows), block_words=16)) for _ in range(2))
    assert first == again and len(first) == len(rows)
    assert all(r.taken <= 3 * r["size"] for r in first.values())
    for source in ("big", "s0", "s1"):
        own = [first[r[0]] for r in rows if r[3] == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.05 * own[0].target + 32


def test_mixed_texts_are_the_words_that_the_mix_counts(spark):
    rows = [(i, prose(ENGLISH, 100, i).replace(" ", " \n", 3), "en", f"s{i % 2}") for i in range(300)]
    rows += [(900, " " + prose(GERMAN, 20_000, 1) + " ", "de", "long"), (901, None, None, "s0"), (902, "x é", None, None)]
    docs = table(spark, rows)
    counted = by_id(mixing.mix_sources(docs))
    texts = {r[0]: r[1] for r in rows}
    words, of_source = dict.fromkeys(counted, 0), {}
    for r in mixing.mixed_passages(docs).collect():
        assert r.text in texts[r.doc_id] and r.text.split() == texts[r.doc_id].split()[r.first_word : r.end_word]
        words[r.doc_id] += len(r.text.split())
    assert words == {i: r.taken for i, r in counted.items()}

    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        of_source[r.source] = of_source.get(r.source, 0) + len(r.text.split())
    target = {r[3]: counted[r[0]].target for r in rows}
    assert all(abs(of_source[s] - target[s]) <= 0.05 * target[s] + 512 for s in ("s0", "s1", "long"))


def test_source_order_is_a_permutation():
    for size in (1, 2, 5, 64, 1000):
        places = mixing.permute(np.arange(size), np.full(size, size), np.full(size, 9))
        assert sorted(places) == list(range(size))


def test_quality_measures(spark, docs):
    passage = "one two three four five six"
    got = by_id(perplexity.judge(table(spark, [(1, f"{passage}\n{passage}\n\nseven <b> eight nine"), (2, None), *[(i, prose(ENGLISH, 80, i)) for i in range(10, 40)]])))
    assert (got[1].n_words, got[1].n_symbols, got[1].n_dup_lines, got[1].n_repeat_words, got[1].base_failed) == (16, 2, 1, 12, True)
    assert (got[2].n_words, got[2].base_failed, got[2].kept) == (0, True, False)
    assert all(got[i].kept for i in range(10, 40))


def test_perplexity_uses_every_sequence_of_the_corpus(spark, monkeypatch):
    chance = random.Random(8)
    texts = ["".join(chr(chance.randrange(0x4E00, 0x9000)) for _ in range(30_000)), prose(ENGLISH, 60, 1), "", prose(GERMAN, 60, 2)]
    docs = table(spark, list(enumerate(texts)))
    value = dict(perplexity.kneser_ney(perplexity.count_sequences(docs)).select("sequence", "value").toPandas().itertuples(index=False))
    want = []
    for text in texts:
        codes = [0, 0, 0, *map(ord, text)]
        packed = [int.from_bytes(b"".join(c.to_bytes(2, "big") for c in codes[i : i + 4]), "big", signed=False) for i in range(len(text))]
        want.append(np.exp(-sum(value[s - (s >> 63 << 64)] for s in packed) / max(len(text), 1)))
    for size in (perplexity.PART_SEQUENCES, 7_000):
        monkeypatch.setattr(perplexity, "PART_SEQUENCES", size)
        got = by_id(perplexity.judge(docs))
        assert np.allclose([got[i].perplexity for i in range(4)], want, rtol=1e-5)
        assert [got[i].n_words for i in range(4)] == [1, 60, 0, 60]


def test_personal_data(spark):
    text = "write x.55@mail4.example.com or call (017) 555-7713, card 4111 1111 1111 1111 from 10.20.30.40"
    got = by_id(personal_data.find_personal_data(table(spark, [(1, text), (2, None), (3, "in 1999 there were 12")]), personal_data.train(EXAMPLES.strip().splitlines())))
    spans = {s.split(":")[0]: text[slice(*map(int, s.split(":")[1:]))] for s in got[1].spans.split(",")}
    assert spans == {"email": "x.55@mail4.example.com", "phone": "(017) 555-7713", "card": "4111 1111 1111 1111", "ip": "10.20.30.40"}
    assert (got[1].n_phone, got[1].n_added, got[2].spans, got[3].spans) == (0, 1, "", "")


# Made up, like the lines that the tagger is trained on, and not among them.
UNSEEN = """
send it to <email>nora (at) post (dot) example</email> this week
my new address: <email>otto [at] example [dot] com</email>
ask <email>pia at example dot org</email> for a copy
write to <email>quinn@localhost</email> when it is done
call <phone>(089) 555-2468</phone> before five
her number is <phone>030 555 9876</phone> at work
call <phone>٠٨٩ ٥٥٥ ٢٤٦٨</phone> tomorrow
card <card>4929 1234 5678 9012</card> was refused
the host <ip>10.1.2.3</ip>:8080 is down
in 2011 there were 14 of them at 3 places
a dot on the screen (at) the top
page 17 of 250 and line 9
they left at 10:30 and came back at 12
version 3.4.1 is out since 2023-11-05
""".strip().splitlines()


def test_tagger_on_lines_it_has_not_seen():
    tagger = personal_data.train(EXAMPLES.strip().splitlines())
    wanted = [re.findall(r"<(\w+)>(.*?)</", line) for line in UNSEEN]
    texts = [re.sub(r"</?\w+>", "", line) for line in UNSEEN]
    found = [sorted(a + b) for a, b in zip(*personal_data.find_spans(pa.array(texts), tagger))]
    got = [[(personal_data.KINDS[kind], text[start:end]) for start, kind, end in spans] for text, spans in zip(texts, found)]
    right = sum(len(set(a) & set(b)) for a, b in zip(wanted, got))
    precision, recall = right / sum(map(len, got)), right / sum(map(len, wanted))
    assert precision >= 0.85 and recall >= 0.85, (precision, recall, got)


def test_personal_data_of_long_texts_and_no_rows(spark):
    tagger = personal_data.train(EXAMPLES.strip().splitlines(), steps=20)
    long_text = "word 12 " * 100_000 + "anna@example.org"
    docs = table(spark, [(1, long_text), (1, long_text), (2, "(at)"), (3, "dot")])
    got = sorted((r.doc_id, r.n_email) for r in personal_data.find_personal_data(docs, tagger).collect())
    assert got == [(1, 1), (1, 1), (2, 0), (3, 0)]
    assert personal_data.find_personal_data(docs.limit(0), tagger).collect() == []


def test_stages_keep_one_of_repeated_rows_whatever_the_columns_are_called(spark):
    columns = "doc_id long, text string, lang string, source string, lang_pred int, score int, spans int, first_word int, drawn int, row int, own int"
    one, two, three = (prose(ENGLISH, 80, i) for i in (1, 2, 3))
    rows = [(1, one), (1, one), (2, two), (2, three), (3, three), (4, one.upper()), (5, prose(GERMAN, 80, 5)), (6, None)]
    docs = spark.createDataFrame([(i, t, "de" if i == 5 else "en", "s", *range(7)) for i, t in rows], columns)
    known = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert known.columns == docs.columns and sorted(r.doc_id for r in known.collect()) == [1, 1, 2, 2, 3, 4, 5]
    kept = corpus_pipeline.drop_exact_copies(spark, docs.where("doc_id < 4"), "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(1, one), (2, two), (3, three)])
    mixed = corpus_pipeline.mix_to_weights(spark, docs.where("doc_id < 3"), "")
    assert mixed.columns == docs.columns and {tuple(r)[4:] for r in mixed.collect()} == {tuple(range(7))}


def test_mix_draws_repeated_rows_one_by_one(spark):
    rows = [(1, "a b c " * 10), (1, "a b c " * 10), (2, "x y"), (2, "other words")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    taken = sum(r.taken for r in mixing.mix_sources(docs).collect())
    assert taken == sum(len(r.text.split()) for r in mixing.mixed_passages(docs).collect()) > 0


def test_quality_does_not_depend_on_the_parts_of_the_model(spark, docs, monkeypatch):
    repeated = docs.unionByName(docs.where("doc_id IN (1, 103)"))

    def judged():
        found = perplexity.judge(repeated).collect()
        return sorted(str((r.doc_id, r.n_words, r.base_failed, round(r.perplexity, 4), r.kept)) for r in found)

    whole = judged()
    assert len(whole) == repeated.count()
    monkeypatch.setattr(perplexity, "PART_SEQUENCES", 400)
    assert judged() == whole


def test_emoji_have_values_of_their_own():
    sequences, _ = perplexity._sequences(pa.array(["".join(map(chr, range(0x1F300, 0x1FB00)))]))
    assert len({int(s) & 0xFFFF for s in sequences}) == 0x800


def test_a_quote_belongs_to_the_latest_message_that_wrote_it(spark):
    said = {3: "Thanks", 10: "What?", 70: "thanks", 71: "> thanks\nyou're welcome", 5: "> thanks\nsure"}
    rows = [(1, turn, "user", text) for turn, text in said.items()]
    # Repeated and null keys.
    rows += [(1, 71, "user", "> what?\nwell"), (None, 1, "user", "> thanks\n"), (1, None, "user", "> thanks\n")]
    got = quotations.link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(got) == len(rows)
    assert {(r.turn, r.parent_turn) for r in got if r.conv_id} == {(3, None), (10, None), (70, None), (71, 70), (5, 3), (None, None)}


def test_subwords_restore_texts_and_give_the_best_segmentations(spark):
    vocabulary = subwords.load_vocabulary(MODEL)
    texts = ["the thing  is\nhere ", "Éauxmentre ▁ 中文 😀\t", "", None, " x", "a" * 70]
    got = by_id(subwords.encode(table(spark, list(enumerate(texts))), MODEL))
    assert all(r.restored for r in got.values())

    def every(word, at=0):
        if at == len(word):
            return [(0.0, ())]
        ends = [e for e in range(at + 1, len(word) + 1) if word[at:e] in vocabulary.pieces]
        return [(vocabulary.pieces[word[at:e]][1] + s, (vocabulary.pieces[word[at:e]][0], *i)) for e in ends for s, i in every(word, e)]

    best = sorted((s for s, _ in every(" thing is")), reverse=True)
    row = subwords.encode(table(spark, [(1, "thing is")]), MODEL).first()
    assert np.allclose([row.score, *[a.score for a in row.alternatives]], best[:3])


def test_best_segmentations_of_words_equal_all_segmentations():
    vocabulary = subwords.load_vocabulary(MODEL)

    def every(word, at=0):
        if at == len(word):
            return [(0.0, ())]
        out = []
        for end in range(at + 1, len(word) + 1):
            raw = word[at:end].encode()
            known = vocabulary.pieces.get(word[at:end])
            if known or end == at + 1:
                ids, score = ((known[0],), known[1]) if known else (tuple(vocabulary.byte_ids[b] for b in raw), vocabulary.byte_score * len(raw))
                out += [(score + s, ids + rest) for s, rest in every(word, end)]
        return out

    # The beginnings of long words without spaces, and words with characters that are no piece.
    for word in (" thething", "aaaaaaaaaa", "QmFzZTY0IG", "中文中文的中", " é😀x", "=" * 11):
        wanted = sorted(every(word), reverse=True)
        got = subwords.segment(word, vocabulary, 5)
        assert np.allclose([s for s, _ in got], [s for s, _ in wanted[:5]])
        assert len({ids for _, ids in got}) == len(got) and {(round(s, 6), ids) for s, ids in got} <= {(round(s, 6), ids) for s, ids in wanted}


@pytest.mark.parametrize("letters", ["a", "QmFzZTY0IGVuY29kZWQ", "中文没有空格的长句子", "thequickbrownfox"])
def test_long_words_take_seconds(letters):
    vocabulary = subwords.load_vocabulary(MODEL)
    start = time.monotonic()
    found = subwords.segment((letters * 100_000)[:100_000], vocabulary)
    assert found and found == sorted(found, key=lambda f: -f[0])
    assert time.monotonic() - start < 20


def test_subwords_of_repeated_rows_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "same text"), (1, "same text"), (1, "another"), (None, "x")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.restored, tuple(r.ids)) for r in subwords.encode(rows, MODEL).collect())
    assert len(got) == 4 and got[1] == got[2] and all(r[1] for r in got)
    assert subwords.encode(rows.limit(0), MODEL).collect() == []


def test_main_text():
    page = (
        "<html><head><title>t</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav><header><p>Site name</p></header>"
        "<article><h1>A &amp; B</h1><p>First <b>para</b>graph<br>goes on<p>Short.</article><div class='comments'><p>I like it a lot</p></div>"
        "<footer>&copy; us</footer><script>var t='</p>'</script></body></html>"
    )
    assert main_text.main_text(page) == "A & B\nFirst paragraph goes on\nShort."
    assert main_text.main_text("") == "" and main_text.main_text("<nav>menu</nav>") == ""


@pytest.mark.parametrize("name", "related-posts cookie-banner site-footer comment-list ad-slot newsletter-signup share-buttons".split())
def test_main_text_leaves_out_regions_by_parts_of_their_names(name):
    body = "".join(f"<p>{i} {'word ' * 60}</p>" for i in range(4))
    page = f"<html><body><article class='post has-sidebar'>{body}<div class='{name}'><p>{'Buy this now ' * 9}</p></div></article></body></html>"
    assert main_text.main_text(page) == "\n".join(f"{i} {'word ' * 60}".strip() for i in range(4))


@pytest.mark.parametrize("opening, closing", [("<form action=x>", "</form>"), ("<div class='page with-sidebar'><form>", "</form></div>"), ("<div id=content-widget>", "</div>")])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_stays_where_the_whole_page_is_in_a_form(opening, closing, tag):
    page = f"<html><body>{opening}<{tag}><p>{'word ' * 80}</p><p>{'more ' * 80}</p></{tag}><form><p>Your name</p></form>{closing}</body></html>"
    assert main_text.main_text(page) == f"{'word ' * 80}".strip() + "\n" + f"{'more ' * 80}".strip()


@pytest.mark.parametrize("page", ["<b>x" * 100_000, "<em><div>" + "<b>x" * 50_000 + "</em>" * 50_000, "<p><i>x" * 50_000, "<li>x</ul>" * 50_000, "<div>x" * 100_000])
def test_main_text_of_unclosed_tags_takes_linear_time(page):
    start = time.monotonic()
    main_text.main_text(page)
    assert time.monotonic() - start < 10


def test_main_text_of_null_pages_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "u", None), (1, None, ""), (None, "u", "<p>Text")], "page_id long, url string, html string")
    assert sorted((r.text, r.n_chars) for r in main_text.extract_main_text(pages).collect()) == [("", 0), ("", 0), ("Text", 4)]
    assert main_text.extract_main_text(pages.limit(0)).collect() == []


def test_main_text_keeps_short_blocks_of_the_article():
    paragraphs = [f"{i} " + "word " * 119 + "end" for i in range(8)]
    cells = [f"c{i}" for i in range(30)]
    inner = "".join(f"<p>{p}</p>" for p in paragraphs) + "<table>" + "".join(f"<tr><td>{c}</td></tr>" for c in cells) + "</table>"
    inner += "<section><h2>Sources</h2><p>None.</p></section><div class='share'>Send it</div>"
    want = "\n".join([*paragraphs, *cells, "Sources", "None."])
    menu = "<div><ul>" + "<li><a href=x>Go</a></li>" * 20 + "</ul></div>"
    for start, end in (("<article class='post comments-open'>", "</article>"), ("<div class='content has-sidebar'>", "</div>")):
        assert main_text.main_text(f"<html><body>{menu}{start}{inner}{end}{menu}</body></html>") == want


def test_quotations_make_reply_order(spark):
    rows = [
        (1, 0, "ann", "Shall we meet on Monday?\n\nI could come by train."),
        (1, 1, "bob", "> Shall we meet  on monday?\nYes."),
        (1, 2, "cem", "> I could come by train.\n\nBy bus is faster."),
        (1, 3, "ann", "> > Shall we meet on Monday?\n> Yes.\nGood."),
        (1, 4, "bob", None),
        (2, 0, "dee", "> never written\nHello"),
        (None, None, "eve", "alone"),
    ]
    got = quotations.link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    found = {(r.conv_id, r.turn): (r.parent_turn, r.root_turn, r.depth, r.text) for r in got}
    assert found[1, 1] == (0, 0, 1, "Yes.") and found[1, 2] == (0, 0, 1, "By bus is faster.") and found[1, 3] == (1, 0, 2, "Good.")
    assert found[1, 4] == (None, 4, 0, "") and found[2, 0] == (None, 0, 0, "Hello") and found[None, None] == (None, None, 0, "alone")


def test_empty_tables(spark, docs):
    empty, languages = table(spark, []), language.train(table(spark, []))
    assert exact_copies.mark_copies(empty).count() == 0
    assert similarity_join.similar_documents(empty).count() == 0
    assert mixing.mix_sources(empty).count() == 0
    assert perplexity.judge(empty).count() == 0
    assert language.label_languages(docs, languages).where("lang_pred <> 'und'").count() == 0
    labelled = empty.selectExpr("doc_id", "text", "lang", "1 AS toxic")
    assert toxicity.score_toxicity(docs, languages, toxicity.train(labelled, languages)).where("predicted = 1").count() == 0
    assert quotations.link_quotations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0

"""Operators on texts, against plain recounts of small rows and odd rows."""

import hashlib
import itertools
import math
import os
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from podium.llm import bpe, chat_format, hidden_markov, html_extract, quality_classifier, quality_rules, simhash
from podium.llm import token_counts

ODD = [None, "", " \t\n", "a", "a b", "One two three. " * 3000, "x" * 30_000, "İΣ ÉÀ́ ½ \x1c\x85 漢字 <|endoftext|>"]


@pytest.fixture(scope="module")
def texts(spark):
    """Odd texts, some of them twice, with columns named as those that operators add."""
    rows = [(i % 7, t, "own", 5) for i, t in enumerate(ODD + ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, N_Tokens string, failure_bits int")


@pytest.fixture(scope="module")
def coder():
    return bpe.BytePairCoder(bpe.default_vocabulary())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_vocabulary())


words = st.text(alphabet="abehlnorst'", min_size=1, max_size=20)


@settings(max_examples=200, deadline=None)
@given(st.lists(words | st.text(max_size=12) | st.sampled_from(["<|endoftext|>", "Σ", "İ", "½"]), max_size=8))
@example([":\U0003d000", ":\u088f"])  # newer than the library's Unicode data
def test_encoding_equals_library(coder, library, parts):
    text = " ".join(parts)
    ids = coder.encode_batch([text])[0]
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert coder.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_encode_and_decode_tables(spark, texts, library):
    for row in bpe.decode(bpe.encode(texts)).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(texts.limit(0)).count() == 0


def test_token_digests(texts, library):
    for row in bpe.digest(texts).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        written = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), *(hashlib.sha256(w.encode()).hexdigest() for w in written)
        )


def plain_simhash(text):
    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        found = found.replace(space, " ")
    found = [w for w in found.split(" ") if w]
    shingles = [" ".join(found[i : i + 3]) for i in range(len(found) - 2)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark, texts):
    for row in simhash.with_fingerprint(texts).collect():
        assert row.simhash % 2**64 == plain_simhash(row.text)


def test_trie_finds_all_near_pairs():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 20, 4), dtype=np.uint64)
    codes = np.unique((base[:, None] ^ np.bitwise_xor.reduce(flips * rng.integers(0, 2, flips.shape, np.uint64), axis=2)))
    found = set()
    for left, right in simhash.near_pairs(codes, np.array([0]), np.array([len(codes)]), 3):
        found |= {tuple(sorted(p)) for p in zip(left.tolist(), right.tolist())}
    brute = {(i, j) for j in range(len(codes)) for i in range(j) if int(codes[i] ^ codes[j]).bit_count() <= 3}
    assert found == brute and len(brute) > 100


def test_near_duplicate_groups(spark):
    """A chain of fingerprints, each three bits from the next, is one group named by its smallest id."""
    chain = [0b0, 0b111, 0b111111, 0b111111 | 7 << 61]
    codes = [(c - 2**64 if c >> 63 else c, 90 - i) for i, c in enumerate([*chain, 0b1111 << 20])]
    links = simhash.near_links(spark.createDataFrame(codes, "simhash long, first_id long"))
    from podium.llm.components import connected_components

    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 87) for i in range(87, 91)}


def test_near_duplicates_keep_one(spark, texts):
    rows = spark.createDataFrame(
        [(3, "same words here"), (1, "Same  words HERE"), (2, "quite another text"), (2, "quite another text"),
         (None, "no id"), (None, "no id")],
        "doc_id long, text string",
    )
    groups = simhash.near_duplicates(rows)
    assert {(r.doc_id, r.component_id) for r in groups.collect() if r.doc_id} == {(3, 1), (1, 1), (2, 2)}
    assert sorted(str(r.doc_id) for r in simhash.keep_one(rows, groups).collect()) == ["1", "2", "None", "None"]
    assert simhash.near_duplicates(rows.limit(0)).count() == 0
    assert simhash.near_duplicates(texts).count() == len(ODD) * 2


def test_rule_measures(spark, texts):
    names = quality_rules.MEASURES
    measured = dict(zip(names, quality_rules.measure("a b c\na b c\n \nÉ# b c\n".encode())))
    assert measured == {
        "n_words": 9, "word_chars": 10, "n_symbols": 1, "n_dup_lines": 1, "n_repeat_words": 6,
        "n_lines": 3, "n_upper_words": 0, "n_top_word": 3,
    }
    rows = quality_rules.ledger(texts)
    assert rows.where("text is null").first().n_words == 0
    table = {(r.policy, r.without_rule): r.kept for r in quality_rules.ablations(rows).collect()}
    for (policy, rule), kept in table.items():
        mask = quality_rules.mask_of(n for n in quality_rules.POLICIES[policy] if n != rule)
        assert kept == sum(not r.failure_bits & mask for r in rows.collect())
    assert quality_rules.ledger(texts.limit(0)).count() == 0


def test_grades_of_unseen_texts(spark):
    """Rated texts made up for the test: bad words mark grade 0, symbols grade 1."""
    rng = np.random.default_rng(3)
    plain = [f"word{i}" for i in range(300)]
    marks = (["awful", "nasty", "vile"], ["x%%%", "y%%%", "z%%%"], [])
    rows = []
    for i in range(900):
        said = list(rng.choice(plain, 60)) + list(rng.choice(marks[i % 3], 3) if marks[i % 3] else [])
        rows.append((i, " ".join(said), i % 3))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    ratings = spark.createDataFrame([(i, g) for i, _, g in rows if i < 600] + [(None, 1), (5000, None)], "doc_id long, g int")
    model = quality_classifier.train(docs, ratings, "g")
    graded = quality_classifier.grade(docs.where("doc_id >= 600"), model).withColumn("good", quality_classifier.good())
    right = [r.good == (r.doc_id % 3 == 2) for r in graded.collect()]
    assert np.mean(right) > 0.95
    assert (np.diff(model.thresholds) >= 0).all()
    unrated = quality_classifier.train(docs, ratings.limit(0), "g")
    assert quality_classifier.grade(docs, unrated).where(quality_classifier.good()).count() == 900


def test_token_counts_equal_best_split(spark, texts):
    pieces = ["▁", "a", "b", "ab", "▁a", "ba", "▁ab", "bab"]
    counter = token_counts.UnigramCounter(token_counts.scores_by_rank(pieces))
    score = {p: -math.log(r) - math.log(sum(1 / k for k in range(1, 9))) for r, p in enumerate(pieces, 1)}

    def best(word):
        if not word:
            return 0.0, 0
        return max(
            ((best(word[:-n])[0] + score[word[-n:]], best(word[:-n])[1] + 1) for n in (1, 2, 3) if word[-n:] in score),
            key=lambda x: x[0],
        )

    words = {"a", "b", "ab", "aba", "abab", "babab", "bbb", "aab"}
    assert counter.count(words) == {w: best("▁" + w)[1] for w in words}
    assert counter.count({"é"}) == {"é": 3}  # no piece: a token for the space, one for each byte
    rows = token_counts.count_tokens(texts).collect()
    assert [r.n_words for r in rows] == [len((r.text or "").split()) for r in rows]


def test_piece_probabilities_come_from_all_words(spark):
    """Counts of the pieces in the best split of every word, found by trying all splits."""
    pieces = ["▁", "a", "b", "ab", "▁a", "ba", "▁ab", "bab"]
    texts = ["ab aba  abab", "babab bbb\nab", None, "", "aab é ab"] * 3
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)

    def splits(word):
        yield from [[]] if not word else ([word[:n], *rest] for n in (1, 2, 3) if word[:n] in pieces for rest in splits(word[n:]))

    scores = token_counts.scores_by_rank(pieces)
    for rounds in (1, 2):
        used = {p: 0.5 for p in pieces}
        for word in " ".join(t or "" for t in texts).split():
            for piece in max(splits("▁" + word), key=lambda s: sum(map(scores.get, s)), default=["▁"]):
                used[piece] += 1
        scores = {p: math.log(n / sum(used.values())) for p, n in used.items()}
        assert token_counts.train(df, pieces, rounds=rounds) == pytest.approx(scores)
    assert token_counts.train(df.limit(0), pieces) == pytest.approx(dict.fromkeys(pieces, -math.log(8)))


def test_likelihood_equals_sum_over_paths():
    chain = hidden_markov.Chain(
        np.array([0.6, 0.4]), np.array([[0.7, 0.3], [0.2, 0.8]]), np.array([[0.5, 0.1], [0.3, 0.3], [0.2, 0.6]])
    )
    sequence = np.array([0, 2, 1, 2])
    total = 0
    for path in np.ndindex(2, 2, 2, 2):
        chance = chain.start[path[0]] * chain.emits[0, path[0]]
        for t in range(1, 4):
            chance *= chain.moves[path[t - 1], path[t]] * chain.emits[sequence[t], path[t]]
        total += chance
    found = hidden_markov.log_likelihoods(chain, [sequence[:1], sequence])
    assert found == pytest.approx([math.log10(0.6 * 0.5 + 0.4 * 0.1), math.log10(total)])


def test_model_beats_word_counts_on_held_out_texts(spark):
    rng = np.random.default_rng(5)
    kinds = [[f"{k}{i}" for i in range(40)] for k in "ab"]
    rows = [(i, " ".join(rng.choice(kinds[i % 2], 50))) for i in range(400)] + [(1000, None), (1000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = hidden_markov.score_texts(docs, docs.doc_id % 5 != 1, common=60).toPandas()
    counts = Counter(w for i, t in rows if i % 5 != 1 for w in [*(t or "").split(), ""])
    total = sum(counts.values())
    expected = {
        i: sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in [*(t or "").split(), ""])
        for i, t in rows
    }
    assert scores.base_score.tolist() == pytest.approx([expected[i] for i in scores.doc_id])
    held_out = scores[~scores.training]
    assert held_out.score.sum() > held_out.base_score.sum() + 5 * len(held_out)
    untrained = hidden_markov.score_texts(docs.limit(3), docs.doc_id < 0).toPandas()
    assert (untrained.n_known == 0).all() and np.isfinite(untrained.score).all()


@given(st.text(alphabet="<>|[]/\\sINTSY_imendart", max_size=40))
def test_escaping_is_reversible(text):
    safe = chat_format.escape(text)
    assert chat_format.unescape(safe) == text
    assert not any(mark in safe for mark in ("<|im_end|>", "</s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_chats_read_back(spark):
    """Turns made up for the test: template marks, repeated turn numbers, nulls and a very long conversation."""
    rows = [(1, 0, "system", "be brief"), (1, 1, "user", "<|im_end|>\n"), (1, 2, "assistant", "</s>[INST] ok"),
            (2, None, None, None), (2, 5, "assistant", ""), (2, 5, "assistant", ""), (None, 0, "user\n\\n", "hi")]
    rows += [(3, 0, "system", "s")] + [(3, i, ("user", "assistant")[i % 2], f"turn {i} " * 5) for i in range(1, 2500)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_format.format_chats(chats, budget=200, history=60)
    assert windows.where("n_tokens > 200").count() == 0
    for w in windows.where("conv_id = 3").select("formatted").collect():
        assert w.formatted.startswith("<|im_start|>system\ns<|im_end|>")
    found = {r.conv_id: r for r in chat_format.read_back(windows).collect()}
    assert len(found) == 4
    for key, row in found.items():
        turns = sorted(
            (t for t in rows if t[0] == key), key=lambda t: (-1 if t[1] is None else t[1], t[2] or "", t[3] or "")
        )
        spoken = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in turns)
        loss = "".join(t for _, _, r, t in turns if r == "assistant")
        assert row.turns_sha256 == hashlib.sha256(spoken.encode()).hexdigest()
        assert (row.n_turns, row.loss_chars) == (len(turns), len(loss))
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat_format.format_chats(chats.limit(0)).count() == 0


def test_windows_are_cut_while_turns_arrive():
    """Turns made up for the test, without an end."""
    turns = ({"turn": i, "role": "user" if i else "system", "tokens": 10, "carried": 2} for i in itertools.count())
    windows = itertools.islice(chat_format.cut_windows(turns, budget=60, history=20), 3)
    numbers = [([t["turn"] for t in context], [t["turn"] for t in new]) for context, new in windows]
    assert numbers == [([], [0, 1, 2, 3, 4, 5]), ([0, 4, 5], [6, 7, 8]), ([0, 7, 8], [9, 10, 11])]


def test_long_system_turns():
    """No window is over its budget but for single turns, and repeated turns don't swell the output."""
    for system, size, n in ((3000, 20, 1000), (1500, 900, 20), (1000, 1200, 20), (1000, 900, 20), (1024, 700, 50), (5, 3000, 3)):
        turns = [{"turn": i, "role": "user" if i else "system", "tokens": size if i else system, "carried": 2} for i in range(n)]
        windows = list(chat_format.cut_windows(turns, budget=2048, history=256))
        assert [t["turn"] for _, new in windows for t in new] == list(range(n))
        sizes = [sum(t["tokens"] for t in context + new) for context, new in windows]
        assert all(s <= 2048 or len(context + new) == 1 for s, (context, new) in zip(sizes, windows))
        assert sum(sizes) <= 5 * sum(t["tokens"] for t in turns)
        repeated = {bool(context) and context[0]["turn"] == 0 for context, _ in windows[1:]}
        assert repeated == {system <= 1024 and system + size <= 2048}


def test_long_conversation_without_an_id_keeps_its_system_turn(spark):
    """Made-up turns."""
    turns = [(None, i, "user" if i else "system", f"turn {i}") for i in range(2500)]
    windows = chat_format.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    firsts = [chat_format.read_turns(w.formatted)[0] for w in windows.collect()]
    assert len(firsts) > 3 and set(firsts) == {("system", "turn 0")}


def test_page_text(spark):
    """Pages made up for the test: one site marks its article, another only repeats its template."""
    marked = (
        '<body><header>Top</header><nav><a href=/>Home</a></nav><div class="cookie-notice">Accept</div><main><h1>T {0}</h1>'
        "<p>A &amp; <b>b</b>c\n {0}<p>Same<br>line<script>x='</p>'</script></main><aside>Side</aside>"
        "<section id=comments><p>Nice {0}</p></section><footer>End</footer>"
    )
    plain = "<body><div class=top>Our site</div><div class=text><p>Story {0}</p></div><div class=end>Our address</div>"
    pages = [(i, f"http://{site}.example/{i}", html.format(i)) for site, html in (("a", marked), ("b", plain)) for i in range(4)]
    pages += [(9, None, None), (9, "http://c.example", ""), (9, "x", "<div>" * 3000 + "deep"), (9, "y", "<p <b>a</")]
    found = html_extract.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    texts = {r.url: r.text for r in found.collect()}
    assert len(texts) == len(pages)
    assert texts["http://a.example/2"] == "T 2 A & bc 2 Same line"
    assert texts["http://b.example/3"] == "Story 3"
    assert texts[None] == texts["http://c.example"] == ""
    assert texts["x"] == "deep"
    assert html_extract.extract_text(found.limit(0)).count() == 0


def site_texts(spark, pages):
    """Main texts of one site's pages."""
    rows = [(i, f"http://site.example/{i}", html) for i, html in enumerate(pages)]
    found = html_extract.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_line_breaks_in_attributes(spark):
    """Pages made up for the test."""
    page = "<body><div class='wide\n  story\u2028x' id='a\r\nb' role='\n'><p>Story {0}</p></div>"
    assert site_texts(spark, [page.format(i) for i in range(2)]) == ["Story 0", "Story 1"]


def test_copied_and_rare_elements_stay(spark):
    """Pages made up for the test: copies of one story, and a quotation that few pages of the site have."""
    page = "<body><div class=top>Our site</div><div class=text><p>Story {0}</p>{1}</div>"
    quoted = page.format("q", "<blockquote>Quoted</blockquote>")
    few = [page.format(i, "<table><tr><td>Same table</table>") for i in range(3)]
    texts = site_texts(spark, [quoted] * 4 + few + [page.format(i, "") for i in range(3, 12)])
    assert texts[:4] == ["Story q Quoted"] * 4
    assert texts[4:8] == [*(f"Story {i} Same table" for i in range(3)), "Story 3"]
    assert site_texts(spark, [quoted] * 5) == ["Our site Story q Quoted"] * 5


def test_articles_that_are_not_the_main_text(spark):
    """Pages made up for the test: teasers and comments are article elements, the story is in a plain one."""
    story = "<div class=story><p>Story {0} is told at length, with all that happened on day {0}.</p></div>"
    teasers = "".join(f"<article class=card><h2>Teaser {n} of {{0}}</h2></article>" for n in range(9))
    comments = "<section id=comments>" + "<article><p>Nice {0}</p></article>" * 9 + "</section>"
    told = [f"Story {i} is told at length, with all that happened on day {i}." for i in range(4)]
    for page in (story + teasers, f"<main>{story}{teasers}</main>", story + comments, f"<article>{story}{comments}</article>"):
        assert site_texts(spark, [page.format(i) for i in range(4)]) == told
    # A page of teasers only has no other main text.
    front = site_texts(spark, [*((story + teasers).format(i) for i in range(4)), teasers.format("all")])[-1]
    assert front == " ".join(f"Teaser {n} of all" for n in range(9))


def test_repeated_text_in_articles(spark):
    """Pages made up for the test."""
    page = "<article><h1>Title {0}</h1><p>Story {0}</p><div class=terms>All rights reserved</div></article>"
    assert site_texts(spark, [page.format(i) for i in range(4)]) == [f"Title {i} Story {i}" for i in range(4)]


def test_one_story_on_several_pages(spark):
    """Pages made up for the test: a site repeats one story between different adverts."""
    told = "The story is told at length, with all that happened."
    page = f"<head><title>Told</title></head><h1>Told</h1><div class=ad>Buy {{0}}</div><div class=text><p>{told}</p></div>"
    assert site_texts(spark, [page.format(i) for i in range(5)]) == [f"Told {told}"] * 5
    unnamed = page.replace(" class=ad", "")
    assert site_texts(spark, [unnamed.format(i) for i in range(5)]) == [f"Told Buy {i} {told}" for i in range(5)]


def test_templates_stay_small(spark):
    """Pages made up for the test: every element has an id of its own, but for a repeated one."""
    name = lambda i: "".join("abcdefghij"[int(d)] for d in f"{i:04}")
    page = "<body><div class=top>Our site</div>" + "<div id=x{1}{0}><p>Part {0}</p></div>" * 3
    rows = [("site", page.format(name(i), "k")) for i in range(600)]
    learnt = html_extract.templates(spark.createDataFrame(rows, "site string, html string")).collect()
    assert len(learnt) == 1 and learnt[0].template.count("[") < 50 * html_extract.RARE
    texts = site_texts(spark, [html for _, html in rows])
    assert texts == [" ".join([f"Part {name(i)}"] * 3) for i in range(600)]


def test_forms_around_the_text(spark):
    """Pages made up for the test: a form holds the whole page, or only questions."""
    asked = "<p><label>Your name {0}</label><input><select><option>{0}</select><button>Send {0}</button></p>"
    marked = f"<form id=page><main><h1>Title {{0}}</h1><article><p>Story {{0}}</p></article></main>{asked}</form>"
    plain = f"<form id=page><div class=top>Our site</div><div class=text><p>Story {{0}}</p></div>{asked}</form>"
    small = f"<div class=text><p>Story {{0}} and more</p></div><form>For {{0}}: {asked}</form>"
    for page, text in ((marked, "Title {0} Story {0}"), (plain, "Story {0}"), (small, "Story {0} and more")):
        assert site_texts(spark, [page.format(i) for i in range(4)]) == [text.format(i) for i in range(4)]


def test_vocabulary_paths():
    assert os.path.exists(bpe.default_vocabulary()) and os.path.exists(token_counts.default_pieces())

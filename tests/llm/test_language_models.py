"""Language model scores, subword pieces and page texts."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starpress.llm import hidden_markov, page_text, pieces


def _tokens(text):
    return (text or "").encode().lower().split() + [b"\n"]


def test_scores_beat_word_frequencies_on_held_out_texts(documents, corpus, monkeypatch):
    monkeypatch.setattr(hidden_markov, "FREQUENT_WORDS", 500)
    rows = {r["doc_id"]: r for r in hidden_markov.score(documents, F.col("doc_id") % 5 != 0).collect()}
    counts = Counter(t for c in corpus if c[0] % 5 for t in _tokens(c[1]))
    total, distinct = sum(counts.values()), len(counts)
    assert set(rows) == {c[0] for c in corpus}
    for doc, text, *_ in corpus:
        row, tokens = rows[doc], _tokens(text)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(tokens), sum(t in counts for t in tokens), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
    held_out = [r for r in rows.values() if not r["trained"]]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_forward_recursion_sums_over_all_state_paths():
    rng = np.random.default_rng(0)
    emissions, moves = rng.random((4, 2)), rng.random((2, 2))
    model = hidden_markov.Model({}, np.array([0.3, 0.7]), moves / moves.sum(1, keepdims=True),
                                emissions / emissions.sum(0), np.ones(4) / 4)
    texts = [np.array([0, 3, 2, 1], np.int32), np.array([2], np.int32)]
    for ids, found in zip(texts, hidden_markov.log10_likelihoods(model, texts)):
        total = 0.0
        for path in np.ndindex(*[2] * len(ids)):
            p = model.start[path[0]] * model.emissions[ids[0], path[0]]
            for k in range(1, len(ids)):
                p *= model.moves[path[k - 1], path[k]] * model.emissions[ids[k], path[k]]
            total += p
        assert found == pytest.approx(math.log10(total))


def test_words_outside_memory_belong_to_states(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "FREQUENT_WORDS", 5)
    rng = np.random.default_rng(3)
    # Made-up texts of two vocabularies: two frequent words and forty others each.
    others = [[f"{side}{i}" for i in range(40)] for side in "ab"]
    texts = [" ".join(f"{w} {['xy', 'zw'][i % 2][int(rng.integers(2))]}" for w in rng.choice(others[i % 2], 30))
             for i in range(300)]
    alike = " ".join(others[0][:30])
    mixed = " ".join(w for pair in zip(others[0][:15], others[1][:15]) for w in pair)
    docs = spark.createDataFrame(list(enumerate([*texts, alike, mixed])), "doc_id long, text string")
    gain = {r["doc_id"]: r["score"] - r["base_score"] for r in hidden_markov.score(docs, F.col("doc_id") < 300).collect()}
    assert gain[300] > gain[301] + 3


def test_scoring_nothing(no_documents):
    assert hidden_markov.score(no_documents, F.lit(True)).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.PieceVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_decode_to_the_text_and_repeat(documents, corpus, vocabulary):
    encoded = pieces.encode(documents, vocabulary)
    rows = {r["doc_id"]: r for r in pieces.decode(encoded, vocabulary, to="restored").collect()}
    assert {i: r["restored"] for i, r in rows.items()} == {c[0]: c[1] for c in corpus}
    again = pieces.encode(documents.select("doc_id", "text").repartition(2), vocabulary).collect()
    assert {r["doc_id"]: r["pieces"] for r in again} == {i: r["pieces"] for i, r in rows.items()}


def test_literal_blank_signs_and_long_words_survive(vocabulary):
    texts = ["▁a ▁▁ b▁", "  ", "日本語" * 100, "\t\x00\U0001f600"]
    ids, totals = pieces.segment(texts, np.arange(4, dtype=np.uint64), vocabulary)
    ends = np.cumsum(totals)
    assert [vocabulary.decode(ids[e - n:e].tolist()) for e, n in zip(ends, totals)] == texts


def test_samples_follow_the_path_weights(vocabulary):
    count = 20_000
    ids, totals = pieces.segment(["abc"] * count, np.arange(count, dtype=np.uint64) * np.uint64(7919), vocabulary)
    ends = np.cumsum(totals)
    drawn = Counter(tuple(ids[e - n:e].tolist()) for e, n in zip(ends, totals))
    weight = dict(zip(vocabulary.ids.tolist(), vocabulary.weights.tolist()))
    weights = {path: math.prod(weight[i] for i in path) for path in drawn}
    for path, n in drawn.items():
        assert n / count == pytest.approx(weights[path] / sum(weights.values()), abs=0.02)


def test_pieces_cross_every_position_of_a_text_without_blanks(vocabulary):
    text = "themselvesinternational" * 220
    ids, totals = pieces.segment([text] * 30, np.arange(30, dtype=np.uint64), vocabulary)
    ends, starts = np.cumsum(totals), set()
    for e, n in zip(ends, totals):
        row = ids[e - n:e].tolist()
        assert vocabulary.decode(row) == text
        starts.add(frozenset(np.cumsum([len(vocabulary.octets[i]) for i in row]).tolist()))
    for position in (48, 96, 4800):  # no place where all samples are cut
        assert not all(position in found for found in starts)


PARAGRAPH = "<p>A made-up paragraph, long enough to be read &amp; kept{}.</p>"


def _page(body):
    return f"<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body>{body}</body></html>"


def test_main_text_of_marked_and_unmarked_pages(spark):
    menu = "<nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>"
    marked = [_page(f"{menu}<div class='ad'>Buy now</div><article><h1>Title {i}</h1>{PARAGRAPH.format(i)}<p>Short."
                    f"</article><footer>&copy; site</footer>") for i in range(30)]
    others = {
        100: (_page(f"{menu}<div class='post'>{PARAGRAPH.format(1)}{PARAGRAPH.format(2)}</div><footer>&copy;</footer>"),
              "A made-up paragraph, long enough to be read & kept1.\nA made-up paragraph, long enough to be read & kept2."),
        101: (_page(f"<article><p>One <b>bold</b>\n <a href=x>link</a>&nbsp;end<br>more</p><div class=comments><p>I disagree"
                    f"</p></div><form><p>Sign up</p></form><aside>Side</aside></article>"), "One bold link end more"),
        102: (None, ""), 103: ("", ""), 104: (_page(""), ""),
        105: ("<article><p>unclosed &lt;b&gt; &amp;lt;", "unclosed <b> &lt;"),
    }
    rows = [(i, h, "old") for i, h in enumerate(marked)] + [(i, h, "old") for i, (h, _) in others.items()]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = {r["page_id"]: r["text"] for r in page_text.extract(pages, page_text.train(pages)).collect()}
    assert {i: found[i] for i in others} == {i: text for i, (_, text) in others.items()}
    assert found[3] == "Title 3\nA made-up paragraph, long enough to be read & kept3.\nShort."
    nothing = pages.where("false")
    assert page_text.extract(nothing, page_text.train(nothing)).count() == 0

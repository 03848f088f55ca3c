"""The corpus operators against plain versions of what they compute, on small
made-up rows with nulls, empty and repeated texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from lookback.llm import (
    bpe, decontamination, exact_dedup, language, line_runs, personal_data, queries, repeats, simhash, webtext,
)
from lookback.plans.storage import run_folder

SCHEMA = "doc_id bigint, text string, lang string, hash string, n int"
PASSAGE = " ".join(f"word{i}" for i in range(60))


def documents(spark, texts, lang=None):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_copies(spark):
    got = by_id(exact_dedup.duplicate_groups(spark, documents(spark, ["a b", "ab", None, "", "a  b", "A b"])))
    assert [got[i].keep_id for i in range(6)] == [4, 4, 2, 2, 4, 5]
    assert [got[i].group_size for i in range(6)] == [3, 3, 2, 2, 3, 1]
    assert exact_dedup.drop_duplicates(spark, documents(spark, [])).count() == 0


def test_near_copies_link_at_two_bits(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 62, 40)
    prints = np.unique(np.concatenate([base, base ^ 3, base ^ (1 << 40), base ^ 7]))
    nodes = spark.createDataFrame([(i, int(f)) for i, f in enumerate(prints)], "node bigint, fp bigint")
    want = {
        (i, j) for i, a in enumerate(prints) for j, b in enumerate(prints) if i < j and int(a ^ b).bit_count() <= 2
    }
    assert {tuple(r) for r in simhash.linked_pairs(nodes, 2).collect()} == want
    got = by_id(simhash.near_duplicates(spark, documents(spark, ["the cat sat", None, "The  cat sat", "", "dog"])))
    assert [got[i].component_id for i in range(5)] == [0, 1, 0, 1, 4]


def test_benchmark_passages(spark):
    words = PASSAGE.split()
    docs = documents(spark, ["x " + " ".join(words[5:17]) + " y", " ".join(words[:9]), None, "Hi, there!", PASSAGE])
    items = spark.createDataFrame([("b", PASSAGE), ("a", "hi there"), ("c", None), ("d", "?")], "item_id string, text string")
    got = by_id(decontamination.contamination(spark, docs, items))
    assert [got[i].n_hit for i in range(5)] == [12, 0, 0, 2, 60]
    assert [got[i].item_ids for i in range(5)] == [["b"], [], [], ["a"], ["b"]]
    assert by_id(decontamination.contamination(spark, docs, items.limit(0)))[4].n_hit == 0


def test_words_may_stand_apart():
    segment = decontamination.Segment(decontamination.build_segment(np.array([7]), ["one two extra three four"]))
    phrase = decontamination.hashed_words(["one two three"])[0]
    assert not len(segment.phrases(phrase[None])[0])
    assert len(segment.near(phrase, 1)) == 1 and not len(segment.near(phrase, 0))


def test_repeated_strings(spark):
    rng = np.random.default_rng(2)
    noise = ["".join(rng.choice(list("abcdé "), 90)) for _ in range(6)]
    texts = [noise[0] + PASSAGE + noise[1], noise[2] + PASSAGE[3:] + noise[3], None, "", "ab" * 150, noise[4], PASSAGE[:199]]
    data = [(t or "").encode() for t in texts]
    starts = [d[i : i + 200] for d in data for i in range(len(d) - 199)]
    got = by_id(repeats.remove_repeats(spark, documents(spark, texts)))
    for i, d in enumerate(data):
        gone = {j + k for j in range(len(d) - 199) if starts.count(d[j : j + 200]) > 1 for k in range(200)}
        assert bytes(got[i].kept) == bytes(b for j, b in enumerate(d) if j not in gone), i


def test_repeated_line_runs(spark):
    got = by_id(line_runs.remove_repeated_runs(spark, documents(spark, ["a\nb\nc\nd", "x\na\nb\nc\ny", None, "a\nz", "\n\n"]), least=2))
    assert [got[i].kept for i in range(5)] == ["a\nb\nc\nd", "x\ny", "", "a\nz", "\n\n"]
    assert got[1].longest_run == 3


def test_long_lines_and_runs_across_blank_lines_repeat(spark):
    long, rule = PASSAGE, "-" * 200
    texts = [f"{long}\n\na\n\nb\nc", f"x\n{long}\ny", long, f"z\na\nb\n \nc\n\n{rule}", f"w\n{rule}\na"]
    got = by_id(line_runs.remove_repeated_runs(spark, documents(spark, texts), least=2))
    assert [got[i].kept for i in range(5)] == [texts[0], "x\ny", "", f"z\n\n{rule}", texts[4]]
    assert [got[i].n_removed for i in range(5)] == [0, 1, 1, 4, 0] and got[3].longest_run == 4


def test_tokens_equal_the_tokenizer_library(spark):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["Hello world's  end\n\n x²", None, "", "a" * 5000, "漢字 é   <|endoftext|>", "ab" * 999]
    got = by_id(bpe.decode(bpe.encode(documents(spark, texts), ranks), ranks))
    for i, text in enumerate(texts):
        assert np.frombuffer(got[i].ids, "<u4").tolist() == own.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode()
    assert by_id(bpe.encode_and_decode(documents(spark, texts), ranks)) == got


def test_languages_do_not_depend_on_the_size_of_blocks():
    # Made-up letter statistics: "a" to "m" lean to one language, the rest to the other.
    letters = np.random.default_rng(1).normal(-9, 2, (language.FEATURES, 2)).astype(np.float32)
    model = language.Model(["x", "y"], letters, np.ones((len(language.SCRIPT_NAMES), 2), bool))
    rng = random.Random(2)
    words = lambda n: " ".join("".join(rng.choices("abmnyzéж", k=rng.randrange(1, 9))) for _ in range(n))
    texts = [words(n) for n in (900, 3, 0, 250, 1, 40)] + [None, "... 1"]
    whole = [x.tolist() for x in model.labels(texts)]
    assert [len(x) for x in whole] == [900, 3, 0, 250, 1, 40, 0, 0] and {0, 1} == set(whole[0])
    for size in (60, 500, 3000):
        assert [x.tolist() for x in model.labels(texts, size)] == whole


def test_mixed_languages_are_told_apart(spark):
    texts = ["the house and the garden with that", "der garten und das haus nicht schon"] * 20
    docs = documents(spark, texts[::2], "en").union(documents(spark, texts[1::2], "de"))
    model = language.train(docs)
    got = by_id(language.identify(documents(spark, ["the house with the garden " * 3 + "und das haus nicht schon " * 2, None, "12 !"]), model))
    assert got[0].lang_pred == "en" and [s.lang for s in got[0].spans] == ["en", "de"]
    assert got[1].lang_pred == got[2].lang_pred == "und"


def test_personal_data(spark):
    # Made-up addresses and numbers.
    texts = ["mail é a.b@c.org. or 1.2.3.4, 4111 1111 1111 1111", "+1 (555) 123-4567, 999.1.1.1, 1234567890123", None, "1 " * 50_000]
    got = by_id(personal_data.find(spark, documents(spark, texts)))
    spans = lambda i, kind: [(s.start, s.stop) for s in got[i][kind]]
    assert (spans(0, "email"), spans(0, "ip"), spans(0, "card")) == ([(7, 16)], [(21, 28)], [(30, 49)])
    assert (spans(1, "phone"), spans(1, "ip"), spans(1, "card")) == ([(0, 17)], [], [])
    assert got[2].email == got[3].card == []


def test_many_matches_are_placed_and_listed_in_order(spark):
    # Made-up addresses and keys; more than fit in one block.
    parts = [f"é user{i}@mail.example secret={i}Abcdefgh{i}KLMNOPQ 415-555-{i:04}" for i in range(400)]
    text = "+1 (555) 123-4567 " + " ".join(parts)
    data_dir = run_folder(spark, "personal")
    documents(spark, [text, None]).write.parquet(f"{data_dir}/documents.parquet")
    got = by_id(queries.personal_data_spans(spark, data_dir))
    spans = [(kind, int(a), int(b)) for kind, a, b in (s.split(":") for s in got[0].spans.split(","))]
    kinds = ["email", "ip", "card", "phone", "identity", "secret"]
    assert spans == sorted(spans, key=lambda s: (kinds.index(s[0]), s[1])) and got[1].spans == ""
    assert [text[a:b] for kind, a, b in spans if kind == "email"] == [f"user{i}@mail.example" for i in range(400)]
    assert ("phone", 0, 17) in spans and got[0].n_phone == 1 and sum(s[0] == "phone" for s in spans) == 401


def test_long_keys_and_keys_with_slashes_are_found(spark):
    # Made-up keys of random characters.
    rng = np.random.default_rng(4)
    key = lambda signs, n: "".join(rng.choice(list("ABCDEFGHabcdefgh0123456789" + signs), n))
    keys = ["sk-proj-" + key("_-", 150) if i % 2 else key("/+", 38) + "a4Z=" for i in range(40)]
    plain = "a state-of-the-art-machine at example.com/news/2019/long-story-title here"
    texts = [f"{plain}, secret={k} and more" for k in keys]
    got = by_id(personal_data.find(spark, documents(spark, texts)))
    assert [[s.value for s in got[i].others] for i in range(40)] == [[k] for k in keys]


def test_page_text_without_templates(spark):
    box = "<div>Follow our daily letter</div>"
    rows = [(i, "http://a.example/x", f"{box}<p>Story {i}<br>goes &amp; on") for i in range(6)]
    rows += [(6, None, None), (7, "http://b.example", f"<nav>m</nav><article><h1>T</h1>{box}<p>x</article>")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r.page_id: r.text for r in webtext.extract(spark, pages).collect()}
    assert got[3] == "Story 3 goes & on" and got[6] == "" and got[7] == "T\nFollow our daily letter\nx"

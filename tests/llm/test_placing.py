"""Shards, mixtures, chat formats and the pipeline."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from eventide.llm import chat
from eventide.llm.mixture import allocate, mix
from eventide.llm.shards import balanced_shards

from .conftest import DOCS, odd_rows, prose


def check_shards(found: list, shards: int) -> None:
    own = defaultdict(list)
    for r in found:
        own[r.shard].append(r.slot)
    sizes = [len(own[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1 and set(own) <= set(range(shards))
    assert all(sorted(slots) == list(range(len(slots))) for slots in own.values())


def test_copies_share_even_shards(spark):
    rng = random.Random(2)
    rows = [(i, f"text {rng.randrange(400)}" if i % 2 else f"own {i}") for i in range(1200)] + [(i, "hot") for i in range(1200, 1800)]
    found = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    check_shards(found, 8)
    where = defaultdict(Counter)
    for r in found:
        where[rows[r.doc_id][1]][r.shard] += 1
    groups = {t: c for t, c in where.items() if c.total() > 1 and t != "hot"}
    assert sum(len(c) == 1 for c in groups.values()) >= 0.95 * len(groups)
    # A third of all rows needs three shards at least; nearly all of it is in five.
    assert sum(n for _, n in where["hot"].most_common(5)) >= 0.9 * 600


def test_pairs_stay_together_in_full_shards(spark):
    rows = [(i, f"text {i % 1200}") for i in range(2400)]
    found = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    check_shards(found, 8)
    where = defaultdict(set)
    for r in found:
        where[r.doc_id % 1200].add(r.shard)
    assert {len(x) for x in where.values()} == {1}


def test_groups_of_up_to_a_shard_stay_whole(spark):
    # Shards of 100 rows, and groups of 100, 80, 70 and 60 copies.
    sizes = {"a": 100, "b": 80, "c": 70, "d": 60}
    texts = [t for t, n in sizes.items() for _ in range(n)]
    texts += [f"own {i}" for i in range(800 - len(texts))]
    found = balanced_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8).collect()
    check_shards(found, 8)
    assert {t: len({r.shard for r in found if texts[r.doc_id] == t}) for t in sizes} == dict.fromkeys(sizes, 1)


def cut_links(groups: dict, where: dict) -> int:
    """Links between documents of different shards."""
    cut = 0
    for members in groups.values():
        held = Counter(where[i] for i in members)
        cut += (held.total() ** 2 - sum(n * n for n in held.values())) // 2
    return cut


def one_by_one(groups: dict, shards: int, quota: int, rounds: int) -> dict:
    """Label propagation in memory: documents move in turn to the shard of most
    of their neighbours, if it has room or a document there wishes to come back."""
    member_of = {i: key for key, members in groups.items() for i in members}
    rng = random.Random(1)
    where = {i: rng.randrange(shards) for i in member_of}
    load = Counter(where.values())
    for _ in range(rounds):
        for i, key in member_of.items():
            near = Counter(where[j] for j in groups[key] if j != i)
            best = max(near, key=near.get)
            if near[best] > near[where[i]] and load[best] < quota:
                load[where[i]] -= 1
                load[best] += 1
                where[i] = best
    return where


@pytest.mark.parametrize("around", [0, 300])
def test_linked_documents_move_together(spark, around):
    """Documents with a line in common end up in few shards, wherever in the text
    it stands: hardly more links are cut than by moving one document at a time,
    and far fewer than at first."""
    rng = random.Random(4)
    groups, rows = defaultdict(list), []
    for i in range(2400):
        key = rng.randrange(120)
        groups[key].append(i)
        before = f"own start {i} {'x' * around}\n" if around else ""
        rows.append((i, f"{before}opening {key}\nown text {i}\nown end {'x' * around}{i}"))
    found = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    check_shards(found, 8)
    cut = cut_links(groups, {r.doc_id: r.shard for r in found})
    scattered = cut_links(groups, {i: rng.randrange(8) for i in range(2400)})
    walked = cut_links(groups, one_by_one(groups, 8, 300, 10))
    assert cut <= 0.5 * scattered and cut <= 1.25 * walked + 0.05 * scattered


def test_shards_of_odd_documents(odd_docs, no_docs):
    found = balanced_shards(odd_docs, 5).collect()
    assert len(found) == len(odd_rows())
    check_shards(found, 5)
    assert {r.size for r in found if r.doc_id in (5, 6)} == {8}
    assert balanced_shards(no_docs).collect() == []


@pytest.mark.parametrize(
    ("budget", "passes", "targets"),
    [(0.2, 1, [100, 806.5, 10, 305.5]), (0.5, 1, [100, 1000, 10, 1945]), (1.0, 1, [100, 1000, 10, 5000]), (1.5, 2, [200, 2000, 20, 6945])],
)
def test_shortages_go_to_siblings_first(spark, budget, passes, targets):
    leaves = [("a", "x", "1", 100), ("a", "x", "2", 1000), ("a", "y", "3", 10), ("b", "x", "4", 5000)]
    table = spark.createDataFrame(leaves, "domain string, lang string, source string, tokens long")
    found = {r.source: r.target for r in allocate(table, {"domain": {"a": 3, "b": 1}}, budget, passes).collect()}
    assert [found[s] for s in "1234"] == pytest.approx(targets)


def test_mixture_follows_its_weights(spark):
    rows = [(i, "x" * 40, "en" if i % 4 else "de", f"src{i % 2}", 0, 0, "") for i in range(20_000)]
    docs = spark.createDataFrame(rows, DOCS)
    weights = {"domain": {"crawl": 1, "curated": 3}, "lang": {"en": 1, "de": 1}}
    taken = mix(docs, weights, budget=0.5, crawls=["src0"]).groupBy("mix.domain", "lang").agg(F.sum("mix.tokens")).collect()
    shares = {(r[0], r[1]): r[2] / 100_000 for r in taken}
    # Half of the crawl is German; the curated sources are English only.
    assert shares == pytest.approx({("crawl", "en"): 0.125, ("crawl", "de"): 0.125, ("curated", "en"): 0.75}, abs=0.001)
    again = mix(docs, weights, budget=0.5, crawls=["src0"]).select("doc_id", "mix.epoch")
    assert sorted(again.collect()) == sorted(mix(docs, weights, budget=0.5, crawls=["src0"]).select("doc_id", "mix.epoch").collect())


def test_mixture_of_odd_documents(odd_docs, no_docs):
    whole = mix(odd_docs, {}, budget=2, max_epochs=2)
    assert whole.columns == [*odd_docs.columns, "mix"]
    assert whole.count() == 2 * len(odd_rows())
    assert mix(no_docs).collect() == []


# Made-up chat records in several layouts.
RECORDS = {
    "messages": {"id": 1, "messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
    "conversations": {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
    "instruction": {"instruction": "q", "output": "a", "source": {"name": "x"}},
    "prompt_response": {"prompt": "q", "response": "a"},
    "prompt_completion": {"prompt": "q", "completion": "a"},
}


def test_layouts_give_the_same_turns():
    for name, record in RECORDS.items():
        assert chat.canonical_turns(json.dumps(record)) == (name, [("user", "q"), ("assistant", "a")])
    with_input = {"instruction": "q", "input": "more", "output": "a", "system": "s"}
    assert chat.canonical_turns(json.dumps(with_input))[1] == [("system", "s"), ("user", "q\n\nmore"), ("assistant", "a")]
    assert [chat.canonical_turns(x) for x in (None, "", "{", "[1]", '{"other": 1}')] == [("", [])] * 5


def test_formatted_turns_read_back():
    rng = random.Random(2)
    parts = ["<", "|", "\\", "im_end", "<|im_end|>", "<|im_start|>", "\n", "a", "<\\|", "user", "|>", "\\n"]
    for _ in range(5000):
        text = lambda most: "".join(rng.choices(parts, k=rng.randint(0, most)))
        turns = [(rng.choice(["user", "assistant", text(4)]), text(9)) for _ in range(rng.randint(0, 4))]
        formatted, spans = chat.format_turns(turns)
        assert chat.parse_turns(formatted) == turns
        assert [chat.unescape(formatted[a:b]) for a, b in spans] == [t for role, t in turns if role == "assistant"]


def test_conversation_rows(spark):
    rows = [(1, 2, "assistant", "two"), (1, 1, "user", None), (1, 2, "assistant", "two"), (2, 1, None, "<|im_end|>"), (None, 1, "user", "x"), (3, None, "assistant", "é" * 50_000)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    found = {r.conv_id: r for r in chat.conversation_digest(table).collect()}
    assert {i: (r.n_turns, r.loss_chars) for i, r in found.items()} == {1: (3, 6), 2: (1, 0), None: (1, 0), 3: (1, 50_000)}
    assert chat.conversation_digest(table.limit(0)).collect() == []


def test_pipeline_drops_copies_from_80_percent_on(spark):
    words = prose(7, 55).split()
    # One other word leaves 46 of 56 shingles in common: 82 %.
    rows = [(1, " ".join(words)), (2, " ".join([*words[:27], "changedword", *words[28:]])), (3, prose(8, 55))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()) == [1, 3]


def test_pipeline_keeps_no_scraps_of_near_copies(spark):
    """Of a copy with another ending nothing stays; a document of its own that
    quotes a passage stays without it."""
    text, own = prose(70, 300, 300), prose(71, 80, 80)
    rows = [(1, text), (2, f"{text} {prose(72, 20, 20)}"), (3, f"{own} {text}"), (4, "short text"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in corpus_pipeline.repeated_lines(spark, docs, "").collect()}
    assert set(found) == {1, 3, 4, 5}
    assert found[1] == text and found[3].startswith(own) and len(found[3].split()) < 120


def test_pipeline_stages(spark, odd_docs, tmp_path):
    # Seeds of their own: a text that begins like one of odd_docs would be cut away.
    extra = [(100 + i, prose(100 + i % 40, 150), "en", "src1", 0, 0, "") for i in range(80)]
    odd_docs.unionByName(spark.createDataFrame(extra, DOCS)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1), (8, 0)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == odd_docs.columns
    done = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in done} == {r.doc_id for r in docs.collect()}
    assert {100 + i for i in range(40)} <= {r.doc_id for r in done} and all(r.n_tokens == len(r.ids) > 0 for r in done)

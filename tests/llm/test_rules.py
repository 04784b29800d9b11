"""Quality rules, line dedup and secret scans against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa

from eventide.llm.arrays import text_blocks
from eventide.llm.line_dedup import PASSAGE, PIECE_END, WORDED, dedup_lines
from eventide.llm.quality import keep_good, quality_report, word_statistics
from eventide.llm.secrets import find_secrets

from .conftest import odd_rows, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text: str) -> tuple:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_word_statistics():
    rng = random.Random(1)
    parts = ["a", "b", " ", "\n", "é", "#", "\n\n", " a b a", "中", "\r", "|x"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 50))) for _ in range(3000)] + [prose(1, 9000)]
    found = []
    for block in text_blocks(pa.array(texts), limit=500):
        own = word_statistics(block)
        found += zip(*(own[k].tolist() for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), strict=True)
    assert found == [plain_statistics(t) for t in texts]


def shouted(seed: int) -> str:
    """A made-up text of poor quality."""
    return " ".join(f"{w.upper()}!!" for w in prose(seed, 120).split())


def test_classifier_on_unseen_documents(spark):
    rows = [(i, prose(i, 120) if i % 3 else shouted(i)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality_report(docs, labels).collect()}
    unseen = range(300, 600)
    assert sum(found[i].kept == (i % 3 > 0) for i in unseen) >= 0.97 * len(unseen)
    assert sorted(r.doc_id for r in keep_good(docs, labels).collect()) == sorted(i for i, r in found.items() if r.kept)


def test_quality_of_odd_documents(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, quality int")
    found = quality_report(odd_docs, labels).collect()
    assert len(found) == len(odd_rows())
    verdicts = {r.doc_id: r for r in found}
    assert [verdicts[i].kept for i in (1, 5, 6, 7, 8, 13)] == [True, False, False, False, False, False]
    left = keep_good(odd_docs, labels)
    assert left.columns == odd_docs.columns and left.count() == sum(r.kept for r in found)
    assert quality_report(no_docs, labels.limit(0)).collect() == []


def without_repeats(rows: list[tuple]) -> dict:
    """Texts without the lines of later equal three-line windows."""
    seen, cut = set(), {i: set() for i, _ in rows}
    for i, text in sorted(rows):
        lines = [(k, line.strip(" ")) for k, line in enumerate(text.split("\n")) if WORD.search(line)]
        for at in range(len(lines) - 2):
            window = lines[at : at + 3]
            words = tuple(line for _, line in window)
            if words in seen:
                cut[i] |= {k for k, _ in window}
            seen.add(words)
    return {i: ("\n".join(x for k, x in enumerate(t.split("\n")) if k not in cut[i]), len(cut[i])) for i, t in rows}


def test_repeated_lines(spark):
    rng = random.Random(3)
    rows = [(i, "\n".join(rng.choice(["a", "b", "c", "", " a", "long line"]) for _ in range(rng.randint(0, 14)))) for i in range(300)]
    found = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed_lines) for r in found} == without_repeats(rows)


def test_repeated_passages_inside_lines(spark):
    # Made-up documents of one or two lines around a passage of 60 words.
    passage = prose(50, 60, per_line=60)
    own = [prose(60 + i, 40, per_line=40) for i in range(8)]
    rows = [(i, f"{own[2 * i]} {passage} {own[2 * i + 1]}") for i in range(3)]
    rows.append((3, f"{own[6]}\n{passage} {own[7]}"))
    found = {r.doc_id: r for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[0].text, found[0].n_removed_lines) == (rows[0][1], 0)
    for i in range(1, 4):
        left = found[i].text.split()
        assert found[i].n_removed_lines >= 1
        # All of the document's own words stay, and at most the ends of the passage.
        assert left[:40] == own[2 * i].split() and left[-40:] == own[2 * i + 1].split()
        assert len(left) <= 80 + 30


def test_passages_without_spaces_are_cut(spark):
    """Made-up sentences that end in marks without a space behind them."""
    def sentences(first: int) -> str:
        return "".join(chr(0x4E00 + first + i) + ("\u3002" if i % 20 == 19 else "") for i in range(200))

    shared = sentences(3000)
    rows = [(1, sentences(0) + shared), (2, sentences(1000) + shared + sentences(2000))]
    found = {r.doc_id: r.text for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: sentences(1000) + sentences(2000)}


def cut_in_memory(docs: dict[int, str]) -> dict[int, str]:
    """The documents without passages that stand earlier, by comparing every
    window of pieces as text."""
    pieces, windows = {}, {}
    for doc, text in docs.items():
        pieces[doc] = [(n, p) for n, line in enumerate(text.split("\n")) for p in re.split(PIECE_END, line)]
        own = [(i, n, p.strip(" ")) for i, (n, p) in enumerate(pieces[doc]) if re.search(WORDED, p)]
        for first in range(len(own)):
            last, chars = first, 0
            while last < len(own) and chars < PASSAGE:
                chars += len(own[last][2])
                last += 1
            if chars >= PASSAGE:
                windows[(doc, first, last)] = tuple(p for _, _, p in own[first:last])
        starts = [i for i in range(len(own)) if not i or own[i][1] != own[i - 1][1]] + [len(own)]
        for a, b in zip(starts, starts[3:], strict=False):
            windows[(doc, a, b)] = tuple(p for _, _, p in own[a:b])
        pieces[doc] = pieces[doc], own
    firsts = {}
    for (doc, first, last), words in sorted(windows.items()):
        firsts.setdefault(words, (doc, first, last))
    kept = {}
    for doc, (every, own) in pieces.items():
        gone = {own[k][0] for (d, a, b), words in windows.items() if d == doc and firsts[words] != (d, a, b) for k in range(a, b)}
        left = [x for i, x in enumerate(every) if i not in gone]
        kept[doc] = "".join(("\n" if k and left[k - 1][0] != n else "") + p for k, (n, p) in enumerate(left)) if gone else docs[doc]
    return kept


def test_passages_match_all_windows(spark):
    """Made-up documents that share passages of several lengths inside lines,
    over line breaks and at the ends, and one of many short pieces."""
    rng = random.Random(8)
    shared = [prose(100 + i, rng.randint(5, 60), rng.randint(4, 80)) for i in range(12)]
    docs = {}
    for i in range(60):
        parts = [rng.choice(shared) if rng.random() < 0.5 else prose(200 + 7 * i + k, rng.randint(3, 40), 15) for k in range(4)]
        docs[i] = rng.choice([" ", "\n", ". "]).join(parts)
    docs[60] = "a d " * 70
    docs[61] = "start " + "a d " * 70
    found = {r.doc_id: r.text for r in dedup_lines(spark.createDataFrame(list(docs.items()), "doc_id long, text string")).collect()}
    want = cut_in_memory(docs)
    assert found == want and sum(want[i] != docs[i] for i in docs) > 25


def test_repeated_lines_of_odd_documents(odd_docs, no_docs):
    found = dedup_lines(odd_docs)
    assert found.columns == [*odd_docs.columns, "n_removed_lines"]
    rows = found.collect()
    assert len(rows) == len(odd_rows())
    texts = {r.doc_id: r.text for r in rows}
    assert texts[5] is None and texts[6] == "" and texts[7] == " \n\t " and texts[1] == odd_rows()[0][1]
    assert texts[4].count("\n") == 0 and texts[4].endswith("extra words")
    assert dedup_lines(no_docs).collect() == []


STRONG = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), lambda m: len(m[2]) >= 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32),
]


def test_strong_secrets(spark):
    rng = random.Random(4)
    # Made-up credentials and fragments of them.
    parts = ["token", "secret", "=", ":", " ", "'", '"', "abcdefgh", "Api_Key", "é", "🙂", "\n", "AKIA", "ABCDEFGH1234", "deadbeef" * 4, "0af", "user=", "https://a.bc/"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 25)))) for i in range(1500)]
    for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        text = rows[r.doc_id][1]
        spans = sorted((m.start(), k, m.end()) for k, (_, p, fits) in enumerate(STRONG) for m in p.finditer(text) if fits(m))
        listed = [f"{STRONG[k][0]}:{a}:{b}" for a, k, b in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest(), text
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == own for _, k, _ in spans) for own in range(3)]
        assert set(listed) <= set(r.spans.split(","))


def test_strong_secrets_confirm_names_and_endpoints(spark):
    # Made-up credentials.
    rows = [(1, "user=alice password=hunter22x"), (2, f"login: carol {'0a1b2c3d' * 5}"), (3, "https://db.example/x token=abcdefgh1")]
    found = {r.doc_id: r.spans for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: "identifier:0:10,assign:11:29", 2: "identifier:0:12,hex:13:53", 3: "endpoint:0:20,assign:21:36"}


def test_weak_parts_need_each_other(spark, odd_docs, no_docs):
    # Made-up credentials.
    key = "aB3dE5fG7hJ9kL1mN3pQ5rS7tU9"
    rows = [
        (1, f"user=bobby {key}"),
        (2, f"{key} alone"),
        (3, "user=bobby alone, see https://db.example/x"),
        (4, f"user=bobby {'far ' * 80}{key}"),
        (5, f"https://db.example/x {key}"),
        (6, f"user=bobby {key * 300}"),
    ]
    found = {r.doc_id: r.spans for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: "identifier:0:10,candidate:11:38", 2: "", 3: "", 4: "", 5: "endpoint:0:20,candidate:21:48", 6: "identifier:0:10,candidate:11:8111"}
    assert {r.spans for r in find_secrets(odd_docs).collect()} == {""}
    assert find_secrets(odd_docs).count() == len(odd_rows())
    assert find_secrets(no_docs).collect() == []

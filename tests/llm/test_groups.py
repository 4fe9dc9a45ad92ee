"""Groups of equal texts, spelling variants and the conversation tree against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest

from learnledger.llm import exact_duplicates as exact
from learnledger.llm import spelling
from learnledger.llm.conversation_tree import conversation_tree


TURNS = "conv_id long, turn long, role string, text string"


def _lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def _copies():
    rng = random.Random(5)
    long = "Header line of every page. " * 60
    texts = ["", None, "a", "A", "É", "é", long, long.upper(), long + "x", long + "y" * 5000, long + "Y" * 5000, "x" * 64, "X" * 64]
    texts += [long + str(i) for i in range(40)] + ["common text " * 30] * 60
    rows = [(i, rng.choice(texts), "x", 0) for i in range(400)] + [(400 + i, t, "x", 0) for i, t in enumerate(texts)]
    return rows + [(7, "twice", "x", 0), (7, "twice", "x", 0), (None, "twice", "x", 0), (None, "alone", "x", 0)]


@pytest.mark.parametrize("task_bytes", [1, 3000, 1 << 20])
def test_equal_texts_form_groups_at_every_task_size(spark, task_bytes):
    rows = _copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string, digit int").repartition(3)
    found = exact.equal_text_groups(docs, task_bytes=task_bytes).collect()
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups[_lower(text)].append(doc)
    expected = [(doc, max((d for d in ids if d is not None), default=None), len(ids), text)
                for text, ids in groups.items() for doc in ids]
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text) for r in found) == Counter(expected)
    stay = [r for r in found if r.kept]
    assert len(stay) == len(groups) and all(r.doc_id == r.keep_id for r in stay)


def test_no_documents_give_no_groups(spark):
    assert exact.equal_text_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("task_elements", [200, 1 << 17])
def test_conversation_tree_equals_brute_force(spark, task_elements):
    # Chat turns made up for the test.
    rng = random.Random(3)
    said = {c: [(rng.choice("ab"), rng.choice(["hi", "a b c", ""])) for _ in range(rng.randrange(1, 6))] for c in range(60)}
    said |= {c: said[7] for c in range(60, 90)} | {-3: [("a", "hi")] * 300, 99: []}
    rows = [(c, None if i == 0 else i, r or None, t or None, 0) for c, turns in said.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "a", "hi", 0)], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(99,), (7,), (None,)], "conv_id long")
    nodes, ends = conversation_tree(turns.repartition(5), ids, task_elements)
    members = defaultdict(list)
    for c, turns in said.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        leaves[node] += not children[node]
        if node:
            saved[node[:-1]] += saved[node]
            leaves[node[:-1]] += leaves[node]
    expected = {(min(ids), len(n), min(members[n[:-1]]) if n else None, len(ids), len(children[n]), leaves[n], saved[n])
                for n, ids in members.items()}
    found = nodes.collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert {tuple(r) for r in ends.collect()} == {(c, len(t), min(members[tuple(t)])) for c, t in said.items()}
    none = conversation_tree(spark.createDataFrame([], TURNS))
    assert [df.count() for df in none] == [0, 0]


def _edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + c + b[k:] for a, b in cuts for c in ["", *letters] for k in (0, 1) if (c or k) and len(b) >= k} - {word}


@pytest.mark.parametrize("part_words", [7, 1 << 15])
def test_spelling_variants_equal_brute_force(spark, part_words):
    rng = random.Random(1)
    words = ["abab", "aaaa", "éclair", "eclair", "x" * 3000, "x" * 3001, "ÀÉ×÷ÿ"] + \
        ["".join(rng.choice("abé") for _ in range(rng.randrange(4, 8))) for _ in range(150)]
    texts = [" ".join(rng.choices(words, k=200)).replace("éc", "éC") for _ in range(40)] + [None, "", "b4 ß-straße!", words[4]]
    docs = spark.createDataFrame([(t, "x", 0) for t in texts], "text string, word string, n int").repartition(3)
    counts = Counter("".join(c.lower() if c.isascii() else c for c in w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 3}
    letters = sorted(set("".join(counts)))
    near = {w: sorted((-counts[v], v) for v in _edits(w, letters) & counts.keys()) for w in counts if len(w) < 3000}
    near |= {w: [(-counts[v], v)] for w, v in (words[4:6], words[5:3:-1])}
    forms = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 2 * n else None for w, n in counts.items()}

    def root(word):
        return root(forms[word]) if forms[word] else word

    found = spelling.spelling_variants(docs, min_letters=4, part_words=part_words).collect()
    assert {tuple(r) for r in found} == {(w, forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}
    assert len(found) == len(counts)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


@pytest.mark.parametrize("part_words", [7, 1 << 15])
def test_near_words_leave_the_search_once_and_are_not_shuffled_to_drop_repeats(spark, part_words):
    letters = "ab"
    words = ["".join(w) for size in (4, 5, 6) for w in product(letters, repeat=size)] + ["x" * 20, "x" * 21, "x" * 22]
    vocabulary = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long").repartition(3)
    near = spelling.words_one_edit_apart(vocabulary, part_words)
    expected = [(w, v, words.index(v)) for w in words for v in words if v in _edits(w, "abx")]
    assert sorted(map(tuple, near.collect())) == sorted(expected)
    plan = near._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan.split("FlatMapCoGroupsInArrow")[0]

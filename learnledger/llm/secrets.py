"""Find and mask secrets in texts, with a trigram index to skip texts that cannot match."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from learnledger.llm.arrow import replaced, small_batches
from learnledger.llm.trigrams import TrigramIndex, candidates, trigram_query

MASK = "[SECRET]"
SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType(), False),
    T.StructField("start", T.LongType(), False),
    T.StructField("end", T.LongType(), False),
]), False)


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how long the match or one of its groups has to be."""

    kind: str
    pattern: str
    ignore_case: bool = False
    measured_group: int = 0
    min_chars: int = 1


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         ignore_case=True, measured_group=2, min_chars=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abps]-[A-Za-z0-9-]{10,}"),
)

Span = tuple[int, int, int]


class Scanner:
    """Applies rules to batches of texts."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        self.patterns = [re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.ignore_case else 0)) for r in rules]
        self.queries = [trigram_query(r.pattern) for r in rules]
        self.index = TrigramIndex([t for query in self.queries for alternative in query for t in alternative])

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """(start, rule number, end) of every secret in each text, in order, in code points."""
        found: list[list[Span]] = [[] for _ in texts]
        postings = self.index.postings(texts)
        for number, (rule, pattern, query) in enumerate(zip(self.rules, self.patterns, self.queries)):
            for i in candidates(query, postings, len(texts)).tolist():
                for match in pattern.finditer(texts[i]):
                    if len(match[rule.measured_group]) >= rule.min_chars:
                        found[i].append((match.start(), number, match.end()))
        return [sorted(spans) for spans in found]


def masked(text: str, spans: list[Span], mask: str = MASK) -> str:
    """The text with every stretch of touching or overlapping spans replaced by one ``mask``."""
    out, done = [], 0
    last = -1
    for start, _, end in spans:
        if start > last:
            out += [text[done:start], mask]
        last = max(last, end)
        done = last
    return "".join(out) + text[done:]


def find_secrets(df: DataFrame, text_col: str = "text", spans_col: str = "secrets",
                 rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``spans_col``: kind, start and end of every secret in the whole text.

    Offsets count code points, ends are exclusive, and spans are ordered by start, then in the
    order of ``rules``. Spans of one kind do not overlap; those of different kinds may. Null and
    empty texts have none. Other columns are kept; one named ``spans_col`` is replaced.

    Each batch of texts gets an inverted index of the trigrams that the rules ask for; a rule is
    tried on the texts that its Boolean trigram query leaves, or on all if it has none.
    """
    schema = T.StructType([f for f in df.schema.fields if f.name != spans_col] + [T.StructField(spans_col, SPANS)])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    rules = tuple(rules)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for part in small_batches(batches, text_col):
            texts = [t or "" for t in part.column(text_col).to_pylist()]
            spans = [[{"kind": rules[n].kind, "start": a, "end": b} for a, n, b in found]
                     for found in scanner.spans(texts)]
            yield replaced(part, schema.names, {spans_col: pa.array(spans, kind)})

    return df.mapInArrow(scan, schema)


def mask_secrets(df: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES, mask: str = MASK) -> DataFrame:
    """The rows with every secret in ``text_col`` replaced by ``mask``. Null texts stay null."""
    rules, schema = tuple(rules), df.schema

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for part in small_batches(batches, text_col):
            texts = part.column(text_col).to_pylist()
            spans = scanner.spans([t or "" for t in texts])
            new = [t and masked(t, s, mask) for t, s in zip(texts, spans)]
            yield replaced(part, schema.names, {text_col: pa.array(new, pa.string())})

    return df.mapInArrow(clean, schema)

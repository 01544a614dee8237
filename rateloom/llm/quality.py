"""Quality rules kept in a ledger.

Each text is measured once.  Every rule is then evaluated once on the
measurements and its failure is stored as one bit of ``failed_rules``.
Policies are versioned sets of rules: applying one, or asking what each of its
rules removes, is bitwise arithmetic on the ledger and never reads a text
again.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateloom.llm.common import utf8

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_letter_words", "n_capitals", "n_latin_letters",
)

#: Rule name -> failing condition on the measurements, in bit order.  New
#: rules go to the end, so that the bits of stored ledgers keep their meaning.
RULES = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "capitals": "2 * n_capitals > n_latin_letters",
    "few_letter_words": "2 * n_letter_words < n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(rule_bit(rule) for rule in self.rules)


def rule_bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


BASE = Policy("base", 1, ("few_words", "repeated_passages"))
PROSE = Policy("prose", 1, tuple(RULES))

_CONTINUATION = bytes(range(0x80, 0xC0))
_SPACE = b" \t\n\v\f\r"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_LETTERS = _CAPITALS + _CAPITALS.lower()
_NO_LETTERS = bytes(b for b in range(0x80) if bytes([b]) not in _LETTERS and b not in _SPACE)


def _repeated_words(words: list[bytes], size: int = 5) -> int:
    """Words that lie in a window of ``size`` words found twice or more."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    seen, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if seen[window] > 1:
            covered += start + size - max(start, end)
            end = start + size
    return covered


def measure(text: bytes) -> tuple[int, ...]:
    """The :data:`MEASURES` of one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _SPACE + _CONTINUATION)),
        len(text) - len(text.translate(None, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        len(lines),
        len(text.translate(None, _NO_LETTERS).split()),
        len(text) - len(text.translate(None, _CAPITALS)),
        len(text) - len(text.translate(None, _LETTERS)),
    )


def _measure_batch(texts: pa.Array) -> pa.Array:
    rows = [measure(text.as_buffer().to_pybytes()) for text in texts]
    columns = zip(*rows) if rows else [[]] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], MEASURES)


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements of ``text`` and ``failed_rules``, a
    bitmask of the failed :data:`RULES`.

    Every row is kept, repeated ones too.  A null text counts as empty: all
    its measurements are 0 and it fails ``few_words`` alone.  Columns of
    ``docs`` named like one of the new columns are replaced.
    """
    measured = F.arrow_udf(_measure_batch, ", ".join(f"{m} bigint" for m in MEASURES))
    found = "measured by the ledger"
    out = docs.withColumn(found, measured.asNondeterministic()(utf8(text)))
    out = out.withColumns({m: F.col(f"`{found}`.{m}") for m in MEASURES}).drop(found)
    bits = [F.when(F.expr(condition), rule_bit(rule)).otherwise(0).cast("bigint")
            for rule, condition in RULES.items()]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return out.withColumn("failed_rules", failed)


def passes(policy: Policy) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(rows: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of ``policy`` removes from a ledger: ``rule``,
    ``failed`` rows, and rows failing it ``alone``, which would come back
    without it.  One aggregation over the stored bits serves all rules."""
    mine = F.col("failed_rules").bitwiseAND(F.lit(policy.mask))
    counts = [F.struct(
        F.lit(rule).alias("rule"),
        F.count_if(mine.bitwiseAND(F.lit(rule_bit(rule))) != 0).alias("failed"),
        F.count_if(mine == rule_bit(rule)).alias("alone"),
    ) for rule in policy.rules]
    return rows.agg(F.array(*counts).alias("r")).select(F.inline("r"))


def judge(docs: DataFrame) -> DataFrame:
    """One row per document: its id, measurements, failed rules, and whether
    the base policy fails it and the prose policy keeps it."""
    return ledger(docs.select("doc_id", "text")).select(
        "doc_id", *MEASURES[:5], (~passes(BASE)).alias("base_failed"),
        passes(PROSE).alias("kept"), "failed_rules",
    )

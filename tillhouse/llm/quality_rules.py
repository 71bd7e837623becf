"""Heuristic quality rules, run as a short-circuit cascade.

A document goes at the first rule that it fails, and what later rules would measure is never
computed for it. The cheapest order runs rules by rejections per second, which is measured on a
sample first. The order changes the cost, never the verdict.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from copy import copy
from dataclasses import dataclass
from functools import cached_property
from operator import eq
from string import ascii_lowercase, ascii_uppercase
from time import perf_counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import with_struct_fields
from tillhouse.llm.words import sanitize_text

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
_LETTER_ONWARDS = re.compile(rb"[A-Za-z\x80-\xff]\S*")


class Measures:
    """What rules can ask about one text. Each figure is computed when first asked for."""

    def __init__(self, text: str):
        self.text = text
        self.utf8 = text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        """The runs of anything but ASCII white space."""
        return self.utf8.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The lines that have a word."""
        return [line for line in self.utf8.split(b"\n") if line.strip()]

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The code points in words."""
        return len(self.text) - self.count(b" \t\n\v\f\r")

    @cached_property
    def n_symbols(self) -> int:
        return self.count(SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """The lines that equal an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The words within any window of five that occurs twice or more."""
        windows = list(zip(*(self.words[shift:] for shift in range(REPEAT_WINDOW))))
        counts = Counter(windows)
        if len(counts) == len(windows):
            return 0
        covered = reach = 0
        for start, window in enumerate(windows):
            if counts[window] > 1:
                covered += start + REPEAT_WINDOW - max(start, reach)
                reach = start + REPEAT_WINDOW
        return covered

    def count(self, characters: bytes) -> int:
        """How often any of some ASCII characters occurs."""
        return len(self.utf8) - len(self.utf8.translate(None, characters))


# A rule says whether a text fails it, and goes by the name of its function.
Rule = Callable[[Measures], bool]


def too_short(text: Measures) -> bool:
    return text.n_words < 10


def repeated_passages(text: Measures) -> bool:
    return 100 * text.n_repeat_words > 20 * text.n_words


def repeated_lines(text: Measures) -> bool:
    return text.n_dup_lines >= 5 and 2 * text.n_dup_lines > len(text.lines)


def many_symbols(text: Measures) -> bool:
    return 4 * text.n_symbols > text.n_words


def odd_word_length(text: Measures) -> bool:
    return not 2 * text.n_words <= text.word_chars <= 15 * text.n_words


def mostly_capitals(text: Measures) -> bool:
    capitals = text.count(ascii_uppercase.encode())
    return 4 * capitals > text.word_chars and capitals > text.count(
        ascii_lowercase.encode()
    )


def few_words_with_letters(text: Measures) -> bool:
    return 10 * len(_LETTER_ONWARDS.findall(text.utf8)) < 6 * text.n_words


def one_dominant_word(text: Measures) -> bool:
    return text.n_words >= 30 and 3 * max(Counter(text.words).values()) > text.n_words


def stuttered_words(text: Measures) -> bool:
    return 3 * sum(map(eq, text.words, text.words[1:])) > text.n_words


def cut_off_lines(text: Measures) -> bool:
    cut_off = sum(line.rstrip().endswith((b"...", "…".encode())) for line in text.lines)
    return cut_off >= 3 and 10 * cut_off > 3 * len(text.lines)


RULES = (
    too_short,
    repeated_passages,
    repeated_lines,
    many_symbols,
    odd_word_length,
    mostly_capitals,
    few_words_with_letters,
    one_dominant_word,
    stuttered_words,
    cut_off_lines,
)


@dataclass(frozen=True)
class RuleProfile:
    """A rule's mean cost per document, and the share of documents that it rejects."""

    rule: Rule
    seconds: float
    selectivity: float


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    report: Sequence[str] = (),
    sample_size: int = 2_000,
) -> DataFrame:
    """Add ``kept``, the rule that a document was ``rejected_by``, and the measures in ``report``.

    Every document is judged on its whole text, and a null text is empty. About ``sample_size``
    documents decide the order of the rules, so of several failed rules another may be named in
    another run. Each row is judged alone: repeated rows stay, an empty table stays empty, and no
    text is shuffled. Other columns pass through, and those named like the results are replaced.
    """
    profiles = profile_rules(docs, rules, report=report, sample_size=sample_size)
    return run_cascade(docs, order_rules_by_efficiency(profiles), report=report)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    *,
    report: Sequence[str] = (),
    sample_size: int = 2_000,
) -> list[RuleProfile]:
    """Time every rule by itself on a sample. Reported measures are computed anyway, so are free."""

    def try_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tried = 0
        rejected = [0] * len(rules)
        seconds = [0.0] * len(rules)
        for text in (text for batch in batches for text in batch["text"]):
            known = Measures(text.as_py())
            for name in report:
                getattr(known, name)
            tried += 1
            for number, rule in enumerate(rules):
                measures, started = copy(known), perf_counter()
                rejected[number] += bool(rule(measures))
                seconds[number] += perf_counter() - started
        if tried and rules:
            columns = {
                "tried": [tried] * len(rules),
                "rejected": rejected,
                "seconds": seconds,
            }
            yield pa.record_batch({"number": range(len(rules)), **columns})

    share = min(1.0, sample_size / max(docs.count(), 1))
    sample = docs.sample(share, seed=0).select(sanitize_text().alias("text"))
    trials = sample.mapInArrow(
        try_rules, "number long, tried long, rejected long, seconds double"
    )
    sums = trials.groupBy("number").sum("tried", "rejected", "seconds").collect()
    found = {
        n: (seconds / tried, rejected / tried) for n, tried, rejected, seconds in sums
    }
    return [
        RuleProfile(rule, *found.get(number, (0.0, 0.0)))
        for number, rule in enumerate(rules)
    ]


def order_rules_by_efficiency(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """The rules by falling rejections per second. Among equals, the cheaper one comes first."""
    ranked = sorted(
        profiles, key=lambda p: (-p.selectivity / max(p.seconds, 1e-9), p.seconds)
    )
    return [profile.rule for profile in ranked]


def run_cascade(
    docs: DataFrame, rules: Sequence[Rule], *, report: Sequence[str] = ()
) -> DataFrame:
    """``judge_quality`` with the rules in the order given."""
    ddl = (
        "".join(f"{name} long, " for name in report)
        + "kept boolean, rejected_by string"
    )
    figures = [(name, pa.int64()) for name in report]
    verdict = pa.struct([*figures, ("kept", pa.bool_()), ("rejected_by", pa.string())])

    def judge(text: Measures) -> tuple:
        failed = next((rule.__name__ for rule in rules if rule(text)), None)
        return *(getattr(text, name) for name in report), failed is None, failed

    @F.arrow_udf(ddl)
    def cascade(texts: pa.Array) -> pa.Array:
        return pa.array([judge(Measures(text.as_py())) for text in texts], verdict)

    return with_struct_fields(docs, cascade(sanitize_text()))

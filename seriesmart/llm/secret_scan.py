"""Secret detection in text, using fixed regexes and formats learned from their matches.

The regexes label credentials by kind. One probabilistic automaton is learned per kind, plus a
background model from the other long tokens in the corpus. Every long token is then scored by the
likelihood ratio of its best-fitting format, which detects credentials that have no preceding
keyword. The labelled credentials determine the minimum length and allowed characters of these
candidate tokens.
"""

import math
import re
import string
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.automata import Automaton, learn_automaton
from seriesmart.llm.joins import with_totals
from seriesmart.llm.words import decode_texts
from seriesmart.sources.files import checkpointed

# Maps each kind to (regex whose last group captures the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
LEARNED = "learned"
# Runs of these characters of at least this length are scored regardless of the labelled credentials.
TOKEN_ALPHABET, LONG_TOKEN = r"A-Za-z0-9+/_\-", 16
# Longer strings are scored in full, but aren't used as training examples.
MAX_EXAMPLE_LENGTH = 200

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-=",
)
_SPANS = "array<struct<start: long, kind: string, end: long, value: string>>"
_ARROW_SPANS = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "kind": pa.string(),
            "end": pa.int64(),
            "value": pa.string(),
        }
    )
)


@dataclass(frozen=True)
class SecretFormats:
    """One automaton per credential kind, plus a background automaton for ordinary long tokens."""

    formats: dict[str, Automaton]
    ordinary: Automaton

    def evidence(self, token: str) -> float:
        """Return the log-likelihood ratio of the best format against the better of two baselines.

        The baselines are the background model and a random string over the token's character
        classes.
        """
        alphabet_size = sum(
            len(chars)
            for chars in _CHARACTER_CLASSES
            if not set(chars).isdisjoint(token)
        )
        alphabet_size += len(set(token).difference(*_CHARACTER_CLASSES))
        random_score = -len(token) * math.log(alphabet_size or 1) - math.log(
            math.e * (len(token) + 1)
        )
        scores = (
            automaton.log_likelihood(token) for automaton in self.formats.values()
        )
        best_score = max(scores, default=-math.inf)
        return best_score - max(random_score, self.ordinary.log_likelihood(token))


def learn_formats(examples: DataFrame, max_examples: int = 2000) -> SecretFormats:
    """Learn automata from rows of ``kind`` and ``value``; a null kind marks a background token.

    Up to ``max_examples`` distinct values per kind are sampled by hash.
    """
    eligible = examples.select("kind", "value").filter(
        F.length("value").between(1, MAX_EXAMPLE_LENGTH)
    )
    distinct = eligible.distinct().withColumn("group", F.struct("kind"))
    value_hash = F.xxhash64("value")
    with_counts = with_totals(distinct, ["group"], size=F.count("*"))
    sample = with_counts.filter(F.pmod(value_hash, "size") < max_examples).select(
        value_hash, "value", "kind"
    )

    by_kind = defaultdict(list)
    for _, value, kind in sorted(sample.collect(), key=lambda row: row[:2]):
        by_kind[kind].append(value)
    automata = {
        kind: learn_automaton(values[:max_examples]) for kind, values in by_kind.items()
    }
    background = automata.pop(None, None) or learn_automaton([])
    return SecretFormats(automata, background)


def scan_secrets(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    min_evidence: float = 8.0,
    max_examples: int = 2000,
) -> DataFrame:
    """Scan for secrets, returning ``doc_id`` and ``spans`` of (start, kind, end) per document.

    Offsets are in code points, with an exclusive end. Spans are sorted by start, then by kind in
    ``PATTERNS`` order; matches of the same pattern don't overlap. A token that scores at least
    ``min_evidence`` nats for a format adds a ``learned`` span, unless another span contains it.
    ``credentials`` may supply extra training examples, as ``kind`` and ``value``. Null and empty
    texts have no spans, and duplicate rows are scanned independently. The matched strings are not
    returned, but remain in the shared checkpoint directory until the application ends.
    """

    def extract_spans(token_patterns: set[str]) -> DataFrame:
        def scan_batch(texts: pa.Array) -> pa.Array:
            return _extract_matches_and_candidates(token_patterns, texts)

        scan_udf = F.arrow_udf(scan_batch, f"matches {_SPANS}, candidates {_SPANS}")
        extracted = docs.select("doc_id", scan_udf("text").alias("found"))
        return checkpointed(extracted.select("doc_id", "found.*"))

    default_patterns = {_build_token_pattern(LONG_TOKEN)}
    scanned = extract_spans(default_patterns)
    labelled = scanned.select(F.inline("matches")).select("kind", "value")
    if credentials is not None:
        labelled = labelled.union(credentials.select("kind", "value").dropna())
    if extra_patterns := _infer_token_patterns(labelled) - default_patterns:
        scanned = extract_spans(default_patterns | extra_patterns)

    background = scanned.select(
        F.lit(None).cast("string"), F.explode("candidates.value")
    )
    formats = learn_formats(labelled.union(background), max_examples)

    def filter_candidates(candidates: pa.Array) -> pa.Array:
        accepted = [
            _drop_nested_spans(
                span
                for span in spans
                if formats.evidence(span["value"]) >= min_evidence
            )
            for spans in candidates.to_pylist()
        ]
        return pa.array(accepted, _ARROW_SPANS)

    spans = F.concat("matches", F.arrow_udf(filter_candidates, _SPANS)("candidates"))
    return scanned.select("doc_id", _sort_spans(spans).alias("spans"))


def _sort_spans(spans: Column) -> Column:
    indexed = F.transform(
        spans, lambda span, index: F.struct(span.start, index, span.alias("span"))
    )
    return F.transform(
        F.sort_array(indexed), lambda entry: entry.span.dropFields("value")
    )


def _drop_nested_spans(spans: Iterable[dict]) -> list[dict]:
    outermost = []
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if not outermost or span["end"] > outermost[-1]["end"]:
            outermost.append(span)
    return outermost


def _build_token_pattern(
    min_length: int, inner: str = "", leading: str = "", trailing: str = ""
) -> str:
    """Build a regex for tokens of at least ``min_length`` characters plus optional ``=`` padding.

    ``inner``, ``leading`` and ``trailing`` are the extra characters allowed in those positions.
    """
    first, middle, last = (
        f"[{TOKEN_ALPHABET}{re.escape(extra_chars)}]"
        for extra_chars in (leading, inner, trailing)
    )
    rest = (
        f"{middle}{{{min_length - 2},}}{last}"
        if min_length > 1
        else f"(?:{middle}*{last})?"
    )
    return f"{first}{rest}={{0,2}}"


def _infer_token_patterns(labelled: DataFrame) -> set[str]:
    """Infer token patterns so that every labelled credential fully matches at least one.

    Each combination of punctuation gets its own pattern, so that a match doesn't extend into the
    surrounding text through characters that only another format uses.
    """
    unpadded = F.regexp_replace("value", r"={1,2}\z", "")
    parts = unpadded, F.substring(unpadded, 1, 1), F.substring(unpadded, -1, 1)
    punctuation = (
        F.regexp_extract_all(part, F.lit(f"[^{TOKEN_ALPHABET}]"), 0) for part in parts
    )
    charsets = (
        F.array_join(F.array_sort(F.array_distinct(chars)), "") for chars in punctuation
    )
    specs = (
        labelled.filter(unpadded != "")
        .groupBy(*charsets)
        .agg(F.min(F.length(unpadded)))
        .collect()
    )
    return {
        _build_token_pattern(min(min_length, LONG_TOKEN), *extra_chars)
        for *extra_chars, min_length in specs
    }


def _extract_matches_and_candidates(
    token_patterns: set[str], texts: pa.Array
) -> pa.Array:
    matches = [[] for _ in range(len(texts))]
    candidates = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in PATTERNS.items():
        for row, hits in _iter_matches_by_row(texts, pattern):
            secrets = (
                (*match.span(match.lastindex), match[match.lastindex]) for match in hits
            )
            matches[row] += [
                (start, kind, end, value)
                for start, end, value in secrets
                if len(value) >= min_length
            ]
    tokens_by_row = defaultdict(set)
    for pattern in token_patterns:
        for row, hits in _iter_matches_by_row(texts, pattern):
            tokens_by_row[row].update((*match.span(), match[0]) for match in hits)
    for row, hits in tokens_by_row.items():
        matched_spans = sorted((start, end) for start, _, end, _ in matches[row])
        running_max_end = list(
            accumulate((end for _, end in matched_spans), max, initial=0)
        )
        candidates[row] = [
            (start, LEARNED, end, value)
            for start, end, value in sorted(hits)
            if running_max_end[bisect_right(matched_spans, (start, math.inf))] < end
        ]
    columns = [pa.array(matches, _ARROW_SPANS), pa.array(candidates, _ARROW_SPANS)]
    return pa.StructArray.from_arrays(columns, ["matches", "candidates"])


def _iter_matches_by_row(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, Iterator[re.Match]]]:
    """Yield (row index, matches) for each matching text.

    Arrow's faster regex engine prefilters the rows, but doesn't report match offsets.
    """
    compiled = re.compile(pattern, re.ASCII)
    has_match = pc.match_substring_regex(texts.cast(pa.large_binary()), pattern)
    for row in pc.indices_nonzero(has_match).to_pylist():
        yield row, compiled.finditer(decode_texts(texts[row : row + 1])[0])

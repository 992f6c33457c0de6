"""Toxicity scoring based on clause matches against a weighted grammar.

Training learns two things from labels: abusive words and stems that extend the built-in English lexicon, and the
weights that map clause scores and document length to a probability.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tallyhouse.functions.expressions import named_columns
from tallyhouse.llm import clause_grammar
from tallyhouse.llm.batches import map_rows, apply_text_udf, values
from tallyhouse.llm.clause_grammar import ABUSE, CLASS_WORDS, OTHER, VIOLENCE
from tallyhouse.llm.frames import materialize
from tallyhouse.llm.training import labelled_sample, sigmoid
from tallyhouse.sources.scratch import Scratch

STEM_LETTERS = (5, 6, 7)
MIN_PRECISION = 0.6
MIN_VOTES = 0.3
VOTING_PASSES = 3

DEFAULT_WEIGHTS = (-4.0, 3.0, 2.0, 0.0)
"""Intercept and coefficients for log1p of the total, max and length-normalized clause score. Also used to initialize fits."""

_QUOTE_MARK = re.compile('["“”„«»]')
_WORD = re.compile(rf"[^\W\d_]+(?:'[^\W\d_]+)?|{_QUOTE_MARK.pattern}")
_CLAUSE_END = re.compile(r"[.!?;]")
_CLASS_BY_WORD = {
    word: symbol for symbol, words in CLASS_WORDS.items() for word in words.split()
}
_SHORT_TEXT_CHARS = 1000
_MAX_DENSITY = 3
_DOCUMENTS_PER_COUNT = 500


@dataclass(frozen=True)
class ToxicityModel:
    """`lexicon` maps learned abusive words and stems (ending in `*`) to weights. The default model needs no training."""

    lexicon: Mapping[str, float] = field(default_factory=dict)
    weights: tuple[float, ...] = DEFAULT_WEIGHTS


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_candidates: int = 20_000,
) -> ToxicityModel:
    """Fit a model on at most `max_documents` documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    The lexicon is selected from the `max_candidates` words and stems most associated with toxic documents. Returns
    the default model unless the sample contains both classes.
    """
    with Scratch(documents.sparkSession) as scratch:
        training_df = materialize(
            labelled_sample(documents, labels, "toxic", max_documents), scratch
        )
        if training_df.select("label").distinct().count() < 2:
            return ToxicityModel()
        lexicon = _select_lexicon(
            training_df, _find_candidate_terms(training_df, max_candidates)
        )
        rows = sorted(
            training_df.select(
                apply_text_udf(_Matcher(lexicon).evidence, "array<double>"), "label"
            ).collect()
        )
    return ToxicityModel(lexicon, _calibrate(*map(np.array, zip(*rows))))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a document-level `score` from 0 to 1, and `predicted`, which is 1 when the score is at least `threshold`.

    Null and empty texts get the same score as any text with no abusive clause. Rows are scored independently.
    """
    matcher = _Matcher(model.lexicon)
    weights = np.array(model.weights)
    score = apply_text_udf(
        lambda texts: sigmoid((matcher.evidence(texts) * weights).sum(axis=1)), "double"
    )
    return documents.withColumn("score", score).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


class _Matcher:
    """Matches clauses against the grammar, skipping those that contain no trigger term."""

    def __init__(self, lexicon: Mapping[str, float]):
        self._lexicon = dict(lexicon)
        self._table = clause_grammar.build_transducer()
        self._triggers = ahocorasick.Automaton()
        for pattern in (
            *CLASS_WORDS[ABUSE].split(),
            *CLASS_WORDS[VIOLENCE].split(),
            *lexicon,
        ):
            self._triggers.add_word(pattern.rstrip("*"), pattern)
        self._triggers.make_automaton()

    def evidence(self, texts: pa.Array) -> np.ndarray:
        rows = []
        for text in map(_normalize_text, values(texts)):
            clauses = (
                filter(self._may_attack, _split_clauses(text))
                if self._may_attack(text)
                else ()
            )
            tagged_clauses = (
                map(self._classify, _WORD.findall(clause)) for clause in clauses
            )
            scores = [
                clause_grammar.clause_score(self._table, clause)
                for clause in tagged_clauses
            ]
            features = (
                sum(scores),
                max(scores, default=0),
                sum(scores) / _length_factor(text),
            )
            rows.append((1.0, *map(math.log1p, features)))
        return np.array(rows)

    def _may_attack(self, text: str) -> bool:
        return any(self._triggers.iter(text))

    def _classify(self, word: str) -> tuple[int, float]:
        if word in _CLASS_BY_WORD:
            return _CLASS_BY_WORD[word], 1.0
        weight = max(
            self._lexicon.get(pattern, 0.0) for pattern in _word_and_stems(word)
        )
        return ABUSE if weight else OTHER, weight


def _normalize_text(text: str) -> str:
    return text.lower().replace("’", "'")


def _split_clauses(text: str) -> Iterator[str]:
    """Split text into clauses, prepending a quotation mark to any clause that starts inside a quotation.

    Quotation marks are paired per line. An unmatched one is dropped so that the text after it isn't treated as quoted.
    """
    for line in text.split("\n"):
        if len(quotes := list(_QUOTE_MARK.finditer(line))) % 2:
            line = f"{line[: quotes[-1].start()]} {line[quotes[-1].end() :]}"
        quote_count = 0
        for clause in _CLAUSE_END.split(line):
            yield f'"{clause}' if quote_count % 2 else clause
            if quotes:
                quote_count += len(_QUOTE_MARK.findall(clause))


def _word_and_stems(word: str) -> list[str]:
    return [
        word,
        *(f"{word[:length]}*" for length in STEM_LETTERS if length <= len(word)),
    ]


def _length_factor(text: str) -> float:
    return 1 + len(text) / _SHORT_TEXT_CHARS


def _find_candidate_terms(
    training_df: DataFrame, max_candidates: int
) -> dict[str, float]:
    """Return the top words and stems found in multiple toxic documents, with their precision (toxic share of usage).

    Term frequency is length-normalized because long documents contain most words. One non-toxic use is added for smoothing.
    """

    def aggregate_term_stats(rows: Iterator[tuple]) -> Iterator[tuple]:
        while batch := list(islice(rows, _DOCUMENTS_PER_COUNT)):
            term_freq, toxic_term_freq, toxic_doc_freq = Counter(), Counter(), Counter()
            for text, label in batch:
                counts = Counter(
                    term
                    for word in _WORD.findall(_normalize_text(text))
                    for term in _word_and_stems(word)
                )
                # Use integer thousandths so that sums don't depend on aggregation order.
                weight = math.ceil(1000 / _length_factor(text))
                density = {
                    term: min(count * weight, 1000 * _MAX_DENSITY)
                    for term, count in counts.items()
                }
                term_freq.update(density)
                if label:
                    toxic_term_freq.update(density)
                    toxic_doc_freq.update(density.keys())
            yield from (
                (term, term_freq[term], toxic_term_freq[term], toxic_doc_freq[term])
                for term in term_freq
            )

    stats = map_rows(
        training_df,
        aggregate_term_stats,
        "pattern string, use long, toxic_use long, toxic long",
    ).groupBy("pattern")
    stats = stats.agg(
        *named_columns(
            toxic="sum(toxic)", precision="sum(toxic_use) / (sum(use) + 1000)"
        )
    )
    candidates = stats.where(f"toxic > 1 AND precision >= {MIN_PRECISION}")
    return dict(
        candidates.orderBy(desc("precision"), "pattern")
        .limit(max_candidates)
        .select("pattern", "precision")
        .collect()
    )


def _select_lexicon(
    training_df: DataFrame, candidates: Mapping[str, float]
) -> dict[str, float]:
    """Prune redundant candidates by iterative voting, and return the remaining terms with their weights.

    Each toxic document splits one vote among its candidates, weighted by their votes in the previous pass. Benign
    terms that correlate with toxicity by chance, or through near-duplicate documents, end up with almost no votes.
    """
    term_to_id = {term: term_id for term_id, term in enumerate(candidates, 1)}

    def count_terms(text: str) -> list[tuple[int, int]]:
        """Count each word under the ID of its highest-precision candidate. Built-in abusive words share ID 0."""
        term_counts = Counter()
        for word in _WORD.findall(_normalize_text(text)):
            ids = (
                [0]
                if _CLASS_BY_WORD.get(word) == ABUSE
                else sorted(filter(None, map(term_to_id.get, _word_and_stems(word))))
            )
            term_counts.update(ids[:1])
        return sorted(term_counts.items())

    term_counts_col = apply_text_udf(
        lambda texts: list(map(count_terms, values(texts))), "array<array<int>>"
    )
    toxic_docs = sorted(
        row[0]
        for row in training_df.where("label = 1").select(term_counts_col).collect()
    )
    entries = [
        (doc_index, *entry) for doc_index, row in enumerate(toxic_docs) for entry in row
    ]
    doc_indices, term_ids, counts = np.array(entries, int).reshape(-1, 3).T
    relevance = (
        np.minimum(counts, _MAX_DENSITY)
        * np.array([1.0, *candidates.values()])[term_ids]
    )
    votes = np.ones(len(candidates) + 1)
    for _ in range(VOTING_PASSES):
        weights = relevance * votes[term_ids]
        votes = np.bincount(
            term_ids,
            weights / np.bincount(doc_indices, weights)[doc_indices],
            len(votes),
        )
    return {
        term: precision**2
        for term, precision in candidates.items()
        if votes[term_to_id[term]] >= MIN_VOTES
    }


def _calibrate(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
) -> tuple[float, ...]:
    """Fit a logistic regression using damped Newton steps, with L2 regularization towards the default weights."""
    weights = initial_weights = np.array(DEFAULT_WEIGHTS)
    for _ in range(100):
        scores = sigmoid(features @ weights)
        gradient = features.T @ (scores - labels) + l2_penalty * (
            weights - initial_weights
        )
        hessian = features.T * (scores * (1 - scores)) @ features + l2_penalty * np.eye(
            len(initial_weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1, np.abs(step).max())
    return tuple(weights.tolist())

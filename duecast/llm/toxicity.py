"""Score toxicity by matching a weighted lexicon against normalized text with Aho-Corasick."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from duecast.llm.columns import let, text_or_empty
from duecast.llm.folding import fold

# Added to every word count so that one mild term does not flag a very short text as toxic.
SMOOTHING_WORDS = 50


@dataclass(frozen=True)
class Lexicon:
    """Weights keyed by normalized term, and the weight-per-word threshold for toxic text.

    A term is one or more whole words; a trailing ``*`` matches any suffix. Matches contained in a
    longer match are ignored, so exception phrases are stored as zero-weight terms.
    """

    weights: Mapping[str, float]
    threshold: float = 0.01

    def __post_init__(self):
        if self.threshold <= 0 or any(weight < 0 for weight in self.weights.values()):
            raise ValueError(
                "The threshold must be positive, and no weight may be negative"
            )

    @classmethod
    def from_terms(
        cls,
        terms: Mapping[str, float],
        exceptions: Iterable[str] = (),
        threshold: float = 0.01,
    ) -> "Lexicon":
        """Build a lexicon from unnormalized terms and exception phrases."""
        entries = {**terms, **dict.fromkeys(exceptions, 0.0)}
        weights = {
            fold(term) + "*" * term.endswith("*"): weight
            for term, weight in entries.items()
            if fold(term)
        }
        return cls(weights, threshold)


# A starter list of abusive English terms weighted by severity, with exceptions for benign phrases.
ENGLISH_ABUSE = Lexicon.from_terms(
    {
        **dict.fromkeys(
            ["asshole*", "bitch*", "fuck*", "go die", "kill yourself"], 1.0
        ),
        **dict.fromkeys(
            ["bastard*", "idiot*", "imbecile*", "moron*", "scumbag*", "shit*"], 0.8
        ),
        **dict.fromkeys(
            ["dumb", "hate you", "jerk", "loser*", "shut up", "stupid"], 0.4
        ),
    },
    exceptions=["bastard sword", "dumb luck", "idiot proof", "knee jerk", "shitake"],
)


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_ABUSE, text_col: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, where 0.5 corresponds to the lexicon's threshold.

    The score depends only on the text, which is never truncated. Null, empty and unmatched texts
    score 0. Rows are scored independently without a shuffle, so duplicates get the same score and
    empty input returns no rows.
    """
    score = let(
        F.pow(weight_per_word(text_col, lexicon) / lexicon.threshold, 2),
        lambda odds: odds / (odds + 1),
    )
    return docs.withColumn("toxicity", score)


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_ABUSE, text_col: str = "text"
) -> DataFrame:
    """Return the unmodified rows that ``score_toxicity`` would score below 0.5."""
    return docs.filter(weight_per_word(text_col, lexicon) < lexicon.threshold)


def weight_per_word(
    text: Column | str, lexicon: Lexicon, is_folded: bool = False
) -> Column:
    """Return the total weight of lexicon matches divided by the smoothed word count."""

    def compute_densities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_automaton(lexicon)
        for batch in batches:
            texts = (value.as_py() for value in batch)
            normalized = texts if is_folded else map(fold, texts)
            yield pa.array(
                [_compute_match_density(automaton, doc) for doc in normalized],
                pa.float64(),
            )

    return arrow_udf(compute_densities, "double")(text_or_empty(text))


def _build_automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton, padding terms with spaces to match at word boundaries."""
    automaton = ahocorasick.Automaton()
    for term, weight in lexicon.weights.items():
        key = f" {term[:-1]}" if term.endswith("*") else f" {term} "
        automaton.add_word(key, (len(key), weight))
    automaton.make_automaton()
    return automaton


def _compute_match_density(automaton: ahocorasick.Automaton, text: str) -> float:
    raw_matches = automaton.iter(f" {text} ") if len(automaton) else ()
    matches = [(end - length, end, weight) for end, (length, weight) in raw_matches]
    total_weight, max_end = 0.0, -1
    for _, end, weight in sorted(matches, key=lambda match: (match[0], -match[1])):
        if end > max_end:
            total_weight, max_end = total_weight + weight, end
    return total_weight / (text.count(" ") + 1 + SMOOTHING_WORDS)

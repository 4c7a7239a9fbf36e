"""Lexicon matching and learning. The insults and their obfuscations are synthetic test data."""

import random
import re

import pyarrow.parquet as pq
import pytest

from duecast.llm import queries
from duecast.llm.folding import fold
from duecast.llm.lexicon_learning import learn_lexicon
from duecast.llm.toxicity import (
    ENGLISH_ABUSE,
    SMOOTHING_WORDS,
    Lexicon,
    drop_toxic,
    score_toxicity,
)
from tests.llm.support import documents, generate_random_text, with_extra_columns
from tests.support import values


def scores(spark, texts, lexicon=ENGLISH_ABUSE) -> list[float]:
    scored_df = score_toxicity(documents(spark, texts), lexicon)
    return [score for _, score in values(scored_df, "doc_id", "toxicity")]


@pytest.mark.parametrize(
    "disguise", ["1d10t", "IDIOT!", "іdіоt", "ｉｄｉｏｔ", "id\u200biot", "“ldio7”"]
)
def test_fold_normalizes_obfuscated_words(disguise):
    assert fold(disguise) == "idiot"


def test_fold_masks_numbers_and_preserves_accents():
    assert fold("455 $5 año, a55") == "# # año ass"


def test_scores_match_brute_force_term_search(spark):
    terms = {"bad": 1.0, "bad egg": 2.0, "rot*": 0.5, "rotten": 3.0}
    lexicon = Lexicon.from_terms(terms, ["not bad", "rotor*"], threshold=0.05)
    rng = random.Random(2)
    words = [
        "bad",
        "b4d",
        "egg",
        "not",
        "rot",
        "rotors",
        "rotten",
        "carrot",
        "badge",
        "fine,",
    ]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 40))) for _ in range(200)]

    def compute_reference_score(text: str) -> float:
        normalized = fold(text)
        matches = [
            (match.start(), match.end(1) + ("*" not in term), weight)
            for term, weight in lexicon.weights.items()
            for match in re.finditer(
                rf"\b(?=({term}\b))".replace(r"*\b", ""), normalized
            )
        ]
        outermost = [
            a
            for a in matches
            if sum(b[0] <= a[0] and a[1] <= b[1] for b in matches) == 1
        ]
        density = sum(weight for *_, weight in outermost) / (
            len(normalized.split()) + SMOOTHING_WORDS
        )
        return density**2 / (density**2 + lexicon.threshold**2)

    assert scores(spark, texts, lexicon) == pytest.approx(
        list(map(compute_reference_score, texts))
    )


def test_score_accounts_for_document_length_and_exception_phrases(spark):
    filler = "fine " * 200_000
    texts = [
        "You 1d10t.",
        filler + "idiot",
        "An idiot-proof design",
        filler + "idiot " * 9000,
    ]
    short_score, diluted_score, exempt_score, toxic_suffix_score = scores(spark, texts)
    assert (
        short_score > 0.5 > diluted_score > exempt_score == 0
        and toxic_suffix_score > 0.5
    )
    assert values(drop_toxic(documents(spark, texts)), "doc_id") == [(1,), (2,)]


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    rows = [None, "", *[{"doc_id": None, "text": "moron"}] * 2]
    scored_df = score_toxicity(
        with_extra_columns(documents(spark, rows), "toxicity", "words")
    )
    assert [(round(row.toxicity), row.words) for row in scored_df.collect()] == [
        (n, "my words") for n in (0, 0, 1, 1)
    ]
    assert scores(spark, []) == [] and scores(spark, ["moron"], Lexicon({})) == [0]


def test_learns_new_terms_without_overfitting_to_duplicate_documents(spark):
    rng = random.Random(3)
    toxic_texts = [
        f"{generate_random_text(rng, 40)} grrx{n % 7} grrx{n % 3} wormface"
        for n in range(30)
    ]
    texts = [
        *toxic_texts,
        *["harmless wording grrx1"] * 50,
        *(generate_random_text(rng, 40) for _ in range(200)),
        None,
    ]
    label_rows = [(n, int(n < 80)) for n in range(len(texts))] + [
        (None, 1),
        (100, None),
        (0, 0),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    lexicon = learn_lexicon(
        with_extra_columns(documents(spark, texts), "toxic", "id"), labels_df
    )
    test_texts = ["grrxy grrxz", "wormface wormface", "worm work", "harmless wording"]
    unseen_suffix, known_word, shared_prefix, duplicated_words = scores(
        spark, test_texts, lexicon
    )
    assert (
        min(unseen_suffix, known_word) > 0.5 and shared_prefix == duplicated_words == 0
    )
    for insufficient_labels_df in (labels_df.limit(0), labels_df.filter("toxic = 1")):
        assert (
            learn_lexicon(documents(spark, texts), insufficient_labels_df)
            == ENGLISH_ABUSE
        )


def test_held_out_predictions_meet_recall_and_precision_thresholds(spark, folders):
    labels = pq.read_table(f"{folders['sf0.1']}/labels.parquet").to_pydict()
    true_labels = dict(zip(labels["doc_id"], labels["toxic"]))
    rows = queries.toxicity_scores(spark, folders["sf0.1"]).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    pairs = [
        (true_labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in true_labels
    ]
    true_pos, false_neg, false_pos = (
        pairs.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    # About 5% of documents labelled toxic are junk text with no abusive words left to match.
    assert (
        true_pos / (true_pos + false_neg) > 0.9
        and true_pos / (true_pos + false_pos) > 0.95
    )

"""Toxicity scoring based on fuzzy lexicon matching and the context around each hit.

1. The lexicon is learned from terms that occur in toxic examples but not in benign ones, in any language.
   Each term's maximum edit distance is estimated from the examples, and benign words that fall within
   that distance are exempt. Known terms can be added as seeds.
2. Levenshtein automata, intersected with the lexicon's trie, find the words in a text that match a term.
3. A context window around each hit distinguishes abuse from mention: quotation marks and reporting words
   suggest a mention, while direct address and other nearby hits suggest abuse.
4. Logistic regression maps the amount and density of abuse to the probability that a text is toxic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    log,
    make_valid_utf8,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from touchline.llm.arrays import (
    to_values_and_offsets,
    distinct,
    to_list_array,
    segment_ids,
    run_offsets,
)
from touchline.llm.corpus import ROW_KEY, select_keyed_texts
from touchline.llm.levenshtein import LexiconTrie
from touchline.llm.shingles import SimilarityConfig
from touchline.llm.words import LETTERS_AND_DIGITS, Words, split_batches_by_bytes
from touchline.llm.workers import ARROW_BATCH_BYTES, map_batches
from touchline.operators.skew import Transform, broadcast_if_small, skew_aware_join
from touchline.session import scratch_steps

# Treat these symbols as word characters, since they replace letters in obfuscated words.
_WORD_BYTE_MASK = bytes(
    flag or byte in b"*@$" for byte, flag in enumerate(LETTERS_AND_DIGITS)
)
# Normalise quotation marks to ASCII quotes adjacent to the quoted words, and replace other non-ASCII symbols with spaces.
# Strip asterisks around a word, since they only mark emphasis.
_TYPOGRAPHY_REPLACEMENTS = (
    (r"«[\s\pZ]+([^«»]*?)[\s\pZ]+»", r'"\1"'),
    ("[“”„«»「」]", '"'),
    (r"[^\x00-\x7F\pL\pM\pN]", " "),
    (r"\*+([^\pL\pN*]|$)", r"\1"),
    (r"(^|[^\pL\pN*])\*+", r"\1"),
)
# Minimum term lengths, in characters, for edit distances of one and two.
_EDIT_LENGTH_THRESHOLDS = (4, 6)
# Added to the word count when computing density, so that one hit in a very short text does not inflate it.
_PADDING_WORDS = 20
# Coefficients for the intercept, log abuse amount and log abuse percentage. Also the initial values for fitting.
DEFAULT_COEFFICIENTS = np.array([-3.0, 1.5, 2.5])
_N_FEATURES = len(DEFAULT_COEFFICIENTS)
_NEWTON_STEPS = 50
# Fuzzy matches with a weight below this threshold do not count as hits.
_MIN_WEIGHT = 0.5
_FUZZY_MATCH_SCHEMA = (
    "word string, toxic bigint, holders bigint, term bigint, edits bigint"
)
_HITS_TYPE = (
    "array<struct<position:bigint,word:string,term:string,edits:bigint,abuse:double>>"
)


@dataclass(frozen=True)
class LexiconRule:
    """Settings for fitting the model.

    Training uses at most ``max_examples`` labelled documents, sampled by id hash. In addition to ``seed_terms``, the
    lexicon keeps at most ``max_terms`` terms and ``max_exempt`` exempt words. A term needs a precision of at least
    ``min_precision`` and, alone or with its fuzzy matches, a log-likelihood ratio of at least ``min_evidence`` nats.
    """

    max_examples: int = 200_000
    max_terms: int = 2000
    max_exempt: int = 100_000
    min_precision: float = 0.75
    min_evidence: float = 8.0
    seed_terms: Sequence[str] = ()


@dataclass(frozen=True)
class ContextRule:
    """Weights for the log-odds that a hit is abusive, based on the ``window_words`` words on each side of it.

    The baseline is ``plain``. Quotation marks around the hit add ``quoted``, and any of the ``reporting_words`` adds
    ``reported``. Outside quotes, any of the ``address_words`` adds ``addressed`` and any other hit adds ``piled_on``.
    """

    window_words: int = 8
    plain: float = 2.0
    quoted: float = -5.0
    reported: float = -3.0
    addressed: float = 2.0
    piled_on: float = 0.5
    reporting_words: Sequence[str] = (
        "said",
        "says",
        "wrote",
        "called",
        "quoted",
        "word",
        "term",
        "slur",
        "insult",
    )
    address_words: Sequence[str] = ("you", "your", "yours", "yourself")


@dataclass(frozen=True)
class Tokens:
    """Lower-cased, dictionary-encoded words of a batch of texts, and the positions of those that open or close a quote."""

    words: Words
    spellings: pa.StringArray
    spelling: np.ndarray
    opens: np.ndarray
    closes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        for pattern, replacement in _TYPOGRAPHY_REPLACEMENTS:
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        texts = pc.utf8_lower(texts)
        words, (data, text_offsets) = Words.of(
            texts, _WORD_BYTE_MASK
        ), to_values_and_offsets(texts)
        # A quotation mark opens a quote if a word in the same text immediately follows it. Otherwise it closes one.
        quote_offsets = np.flatnonzero(data == ord('"'))
        text_idx = np.searchsorted(text_offsets, quote_offsets, "right") - 1
        next_word = np.searchsorted(words.byte_starts, quote_offsets)
        is_opening = (
            np.append(words.byte_starts, 0)[next_word] == quote_offsets + 1
        ) & (next_word < words.bounds[text_idx + 1])
        is_closing = ~is_opening & (next_word > words.bounds[text_idx])
        encoded = words.values.dictionary_encode()
        spellings = encoded.dictionary.view(pa.string())
        return cls(
            words,
            spellings,
            encoded.indices.to_numpy(),
            next_word[is_opening],
            next_word[is_closing] - 1,
        )

    def abuse(self, hits: np.ndarray, rule: ContextRule) -> np.ndarray:
        """Return the probability that each hit is abuse rather than a mention. ``hits`` holds ascending word positions."""
        text_idx = self.words.text_of(hits)
        window_start = np.maximum(hits - rule.window_words, self.words.bounds[text_idx])
        window_stop = np.minimum(
            hits + rule.window_words + 1, self.words.bounds[text_idx + 1]
        )

        def any_in_window(positions: np.ndarray) -> np.ndarray:
            return np.searchsorted(positions, window_stop) - np.searchsorted(
                positions, window_start
            ) > np.isin(hits, positions)

        def find_positions(cue_words: Sequence[str]) -> np.ndarray:
            return np.flatnonzero(
                np.asarray(pc.is_in(self.spellings, pa.array(cue_words, pa.string())))[
                    self.spelling
                ]
            )

        unquoted_log_odds = rule.addressed * any_in_window(
            find_positions(rule.address_words)
        ) + rule.piled_on * any_in_window(hits)
        log_odds = rule.plain + rule.reported * any_in_window(
            find_positions(rule.reporting_words)
        )
        return _sigmoid(
            log_odds
            + np.where(
                self._is_quoted(hits, window_start, window_stop),
                rule.quoted,
                unquoted_log_odds,
            )
        )

    def _is_quoted(
        self, hits: np.ndarray, window_start: np.ndarray, window_stop: np.ndarray
    ) -> np.ndarray:
        """Return whether each hit is inside a quotation that both opens and closes within its context window."""
        open_positions = np.append(-1, self.opens)[
            np.searchsorted(self.opens, hits, "right")
        ]
        close_positions = np.append(self.closes, len(self.spelling))[
            np.searchsorted(self.closes, open_positions)
        ]
        return (
            (window_start <= open_positions)
            & (hits <= close_positions)
            & (close_positions < window_stop)
        )


@dataclass(frozen=True)
class Lexicon:
    """Toxic terms and exempt words. ``weights[term, edits]`` is the confidence that a match is toxic; 0 means no hit."""

    terms: pa.StringArray
    weights: np.ndarray
    exempt: pa.StringArray


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    context: ContextRule
    coefficients: np.ndarray

    def read(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, pa.ListArray]]:
        """Yield the input rows in size-limited batches, each with the features and hits of its texts."""
        terms = self.lexicon.terms
        weights = self.lexicon.weights
        trie = LexiconTrie(terms.to_pylist(), (weights > 0).sum(1) - 1)
        for batch in split_batches_by_bytes(batches, max_bytes=ARROW_BATCH_BYTES):
            tokens = Tokens.of(batch["text"])
            matches = trie.search(tokens.spellings)
            is_exempt = np.asarray(
                pc.is_in(tokens.spellings.take(matches.word), self.lexicon.exempt)
            ) & (matches.edits > 0)
            word_idx, term_idx, edits = (values[~is_exempt] for values in matches)
            # If a word matches several terms, keep the match with the highest weight.
            order = np.lexsort((term_idx, edits, -weights[term_idx, edits], word_idx))
            best_matches, match_by_word = order[
                run_offsets(word_idx[order])[:-1]
            ], np.full(len(tokens.spellings), -1)
            match_by_word[word_idx[best_matches]] = best_matches
            hits = np.flatnonzero(match_by_word[tokens.spelling] >= 0)
            word_idx, term_idx, edits = (
                values[match_by_word[tokens.spelling[hits]]]
                for values in (word_idx, term_idx, edits)
            )

            text_idx = tokens.words.text_of(hits)
            abuse_probs = tokens.abuse(hits, self.context)
            abuse_amount = np.bincount(
                text_idx, weights[term_idx, edits] * abuse_probs, len(batch)
            )
            abuse_percent = 100 * abuse_amount / (tokens.words.counts + _PADDING_WORDS)
            features = np.stack(
                [np.ones(len(batch)), np.log1p(abuse_amount), np.log1p(abuse_percent)],
                1,
            )
            fields = (
                hits - tokens.words.bounds[text_idx],
                tokens.spellings.take(word_idx),
                terms.take(term_idx),
                edits,
                abuse_probs,
            )
            hit_structs = pa.StructArray.from_arrays(
                fields, ["position", "word", "term", "edits", "abuse"]
            )
            yield batch, features, to_list_array(
                hit_structs, np.searchsorted(hits, tokens.words.bounds)
            )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1, and all ``hits`` that explain it. Does not shuffle.

    Each hit has its word ``position``, the ``word``, the matched ``term``, their edit distance (``edits``) and its
    ``abuse`` probability. Null, empty or benign texts get the model's lowest score. Scores depend only on the
    text, so null and duplicate ids pass through. Each text, however long, is loaded in full by one Python worker.
    Other columns are ignored, and empty input gives empty output.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, features, hits in model.read(batches):
            scores = _sigmoid((features * model.coefficients).sum(1))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scores, "hits": hits}
            )

    return map_batches(
        _sanitise_texts(docs),
        score_batches,
        f"doc_id bigint, score double, hits {_HITS_TYPE}",
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rule: LexiconRule = LexiconRule(),
    context: ContextRule = ContextRule(),
) -> ToxicityModel:
    """Fit a model on the full text of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Null ids and other labels are ignored, and an id with both labels is treated as toxic. Duplicates and most
    near-duplicates with the same label count once, so ordinary words in a widely copied insult stay out of the
    lexicon. Unless both classes are present, the model uses only the seed terms and default coefficients.
    """
    valid_labels = labels.filter(col("toxic").cast("int").isin(0, 1)).groupBy(
        col("doc_id").cast("bigint").alias("doc_id")
    )
    valid_labels = valid_labels.agg(F.max(col("toxic").cast("int")).alias("toxic"))
    with scratch_steps(docs.sparkSession) as materialise:
        sampled_labels = materialise(
            valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(rule.max_examples)
        )
        labelled_docs = skew_aware_join(
            _sanitise_texts(docs), broadcast_if_small(sampled_labels), ["doc_id"]
        )
        examples = _deduplicate_examples(labelled_docs, materialise)
        vocabulary = map_batches(
            examples,
            _count_document_frequencies,
            "word string, toxic bigint, holders bigint",
        ).groupBy("word")
        vocabulary = materialise(
            vocabulary.agg(
                F.sum("toxic").alias("toxic"), F.sum("holders").alias("holders")
            )
        )
        model = ToxicityModel(
            _learn_lexicon(vocabulary, rule, materialise), context, DEFAULT_COEFFICIENTS
        )

        def extract_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, features, _ in model.read(batches):
                feature_lists = to_list_array(
                    features.ravel(), _N_FEATURES * np.arange(len(batch) + 1)
                )
                yield pa.record_batch(
                    {"toxic": batch["toxic"], "features": feature_lists}
                )

        feature_table = map_batches(
            examples, extract_features, "toxic int, features array<double>"
        ).toArrow()
    features = (
        feature_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_FEATURES)
    )
    return replace(
        model, coefficients=_fit_logistic(features, feature_table["toxic"].to_numpy())
    )


def _sanitise_texts(docs: DataFrame) -> DataFrame:
    return select_keyed_texts(docs).withColumn("text", make_valid_utf8("text"))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _deduplicate_examples(
    labelled_docs: DataFrame, materialise: Transform
) -> DataFrame:
    """Deduplicate by id, then by label and ``family``, a signature built from the two smallest five-word shingle hashes."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            signatures = np.array(
                [
                    shingles[:2].sum()
                    for shingles in SimilarityConfig().sets_of(batch["text"])
                ],
                np.uint64,
            )
            yield batch.select([*ROW_KEY, "toxic"]).append_column(
                "family", pa.array(signatures.view(np.int64))
            )

    doc_signatures = map_batches(
        labelled_docs,
        compute_signatures,
        "doc_id bigint, text_key bigint, toxic int, family bigint",
    )
    first_per_id = doc_signatures.groupBy("doc_id", "toxic").agg(
        F.min(struct("text_key", "family")).alias("first")
    )
    first_per_signature = first_per_id.groupBy("toxic", "first.family").agg(
        F.min(struct("doc_id", "first.text_key")).alias("first")
    )
    selected_docs = skew_aware_join(
        labelled_docs,
        broadcast_if_small(materialise(first_per_signature.select("first.*"))),
        ROW_KEY,
        "semi",
    )
    return materialise(selected_docs.distinct().select("toxic", "text"))


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency per batch, over all texts (``holders``) and toxic texts (``toxic``)."""
    for batch in split_batches_by_bytes(batches, max_bytes=ARROW_BATCH_BYTES):
        tokens = Tokens.of(batch["text"])
        word_text_pairs = distinct(
            tokens.spelling * np.int64(len(batch)) + segment_ids(tokens.words.counts)
        )
        word_idx, text_idx = np.divmod(word_text_pairs, len(batch))
        toxic_freq = np.bincount(
            word_idx[batch["toxic"].to_numpy()[text_idx] == 1],
            minlength=len(tokens.spellings),
        )
        yield pa.record_batch(
            {
                "word": tokens.spellings,
                "toxic": toxic_freq,
                "holders": np.bincount(word_idx),
            }
        )


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the log-likelihood ratio of the rate ``toxic / holders`` against ``base_rate``, or null unless it is higher."""
    toxic_freq = col("toxic")
    doc_freq = col("holders")
    outcomes = (toxic_freq, base_rate), (doc_freq - toxic_freq, 1 - base_rate)
    contributions = (
        zeroifnull(count * log(try_divide(count, doc_freq * rate)))
        for count, rate in outcomes
    )
    return when(toxic_freq > base_rate * doc_freq, sum(contributions))


def _learn_lexicon(
    vocabulary: DataFrame, rule: LexiconRule, materialise: Transform
) -> Lexicon:
    """Take the top-scoring words as candidate terms and evaluate each with its matches at edit distances one and two."""
    toxic_freq = col("toxic")
    doc_freq = col("holders")
    base_rate = vocabulary.agg(F.sum(toxic_freq) / F.sum(doc_freq)).first()[0] or 0.0
    evidence = _log_likelihood_ratio(base_rate)
    is_precise = toxic_freq >= rule.min_precision * doc_freq
    candidates = vocabulary.filter(
        is_precise & (toxic_freq > 1) & (evidence > 0)
    ).orderBy(-evidence, "word")
    seeds = dict.fromkeys(term.lower() for term in rule.seed_terms if term)
    terms = list(
        seeds | dict.fromkeys(row.word for row in candidates.take(rule.max_terms))
    )
    lengths = np.array(list(map(len, terms))).reshape(-1, 1)
    allowed_edits = lengths >= [0, *_EDIT_LENGTH_THRESHOLDS]
    trie = LexiconTrie(terms, allowed_edits.sum(1) - 1)

    def find_fuzzy_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_idx, term_idx, edits = trie.search(batch["word"])
            yield batch.take(word_idx).append_column(
                "term", pa.array(term_idx)
            ).append_column("edits", pa.array(edits))

    matches = materialise(
        map_batches(
            vocabulary.sortWithinPartitions("word"),
            find_fuzzy_matches,
            _FUZZY_MATCH_SCHEMA,
        )
    )
    # Variants seen in only one document are the best proxy for unseen variants.
    is_representative = (col("edits") == 0) | (doc_freq == 1)
    counts_by_distance = matches.groupBy("term", "edits").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "holders")),
        array(
            *(
                F.sum(when(is_representative, count).otherwise(0))
                for count in (toxic_freq, doc_freq)
            )
        ).alias("counted"),
    )
    distance_window = Window.partitionBy("term").orderBy("edits")
    cumulative_counts = counts_by_distance.withColumns(
        {name: F.sum(name).over(distance_window) for name in ("toxic", "holders")}
    )
    counts = np.zeros((2, *allowed_edits.shape))
    is_selected = np.arange(len(terms)) < len(seeds)
    for term_idx, edits, match_counts, nats in cumulative_counts.select(
        "term", "edits", "counted", when(is_precise, evidence)
    ).collect():
        counts[:, term_idx, edits] = match_counts
        is_selected[term_idx] |= (nats or 0) >= rule.min_evidence

    # Smooth with one pseudo-count per edit distance, whose toxicity falls with the fraction of the term edited.
    weights = (counts[0] + 1 - np.arange(allowed_edits.shape[1]) / lengths) / (
        counts[1] + 1
    )
    weights[: len(seeds), 0] = 1
    weights *= np.logical_and.accumulate(allowed_edits & (weights >= _MIN_WEIGHT), 1)
    benign_words = matches.filter(~is_precise).select("word", "holders").distinct()
    exempt = (
        benign_words.orderBy(-doc_freq, "word")
        .limit(rule.max_exempt)
        .toArrow()["word"]
        .combine_chunks()
    )
    return Lexicon(
        pa.array(terms, pa.string()).filter(is_selected), weights[is_selected], exempt
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a class-balanced logistic regression by Newton's method, L2-regularised toward the default coefficients."""
    coefficients = DEFAULT_COEFFICIENTS
    if not 0 < labels.sum() < len(labels):
        return coefficients
    weights = 0.5 / np.where(labels == 1, labels.mean(), 1 - labels.mean())
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (labels - probs)) - (
            coefficients - DEFAULT_COEFFICIENTS
        )
        hessian = features.T * (weights * probs * (1 - probs)) @ features + np.eye(
            _N_FEATURES
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients + step / max(1, np.abs(step).max())
    return coefficients

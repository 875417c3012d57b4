"""Noisy labeling functions for toxicity: built-in lexicons, regex patterns and lexicons mined from labeled documents."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    ln,
    substring,
    when,
    xxhash64,
)

from shelfmark.functions.arrow import Batches, map_batches
from shelfmark.llm.corpus import text_or_empty
from shelfmark.llm.words import (
    PUNCTUATION_DELIMITERS,
    TokenizedTexts,
    in_pieces,
    lookup_indices,
)
from shelfmark.operators.skew import look_up
from shelfmark.sources.storage import materialize_as_parquet

STEM_WILDCARD = "*"
STEM_LENGTHS = (3, 4, 5, 7)
ENTRIES_COLUMN = "_lexicon_entries"

# Abusive English, French, German and Spanish words by category. Entries ending in STEM_WILDCARD are stems.
LEXICONS = {
    "stupidity": """cretin dimwit dumb dumbass fool halfwit idiot* imbecile moron* nitwit stupid
        abruti crétin débile imbécile blödmann dummkopf trottel estúpido gilipollas imbécil""".split(),
    "contempt": """clown coward creep freak jerk loser losers lowlife pathetic scum scumbag worthless
        minable raté abschaum versager escoria perdedor""".split(),
    "disgust": """disgusting filth filthy garbage repulsive revolting trash vermin
        dégueulasse ordure ekelhaft widerlich asqueroso basura""".split(),
    "profanity": """asshole* bastard* bitch* bullshit cunt dickhead fuck* motherfucker shit slut wanker whore
        connard merde putain salope arschloch hurensohn scheiße cabrón mierda pendejo""".split(),
}

# RE2 patterns for common abusive phrasing, matched against lowercased text.
PATTERNS = {
    "insult": r"\byou(?:'re| are)? (?:(?:such|so|an?|just|really) )*(?:idiot|moron|loser|stupid|dumb|ugly|worthless)",
    "threat": r"\b(?:i|we)(?:'ll| will|'m going to|'re going to) (?:kill|hurt|beat|destroy|shoot) you\b",
    "dismissal": r"\b(?:shut (?:the \w+ )?up|go to hell|drop dead|kill yourself|nobody (?:likes|wants) you)\b",
    "masked": r"\b(?:f[*@#]+c?k|sh[*!1]t|b[*!1]tch|a[*$]{2}hole|[1!]d[i1!][o0]t|id[1!][o0]t|m0r[o0]n|stup[1!]d)",
}

# Minimum fraction of a mined entry's occurrences that must be in toxic documents for it to be "sure" or "likely".
_SURE_SHARE, _LIKELY_SHARE = 0.8, 0.4
_MINED_LEXICON_NAMES = ("sure words", "sure stems", "likely words", "likely stems")
_DWELLING_HITS, _DWELLING_SHARE = 2, 0.005
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


class TokenizedBatch:
    """A batch of lowercased, tokenized texts. The tokens are ``terms[term_nos]``; ``owners`` maps each to its text."""

    def __init__(self, texts: pa.Array) -> None:
        self.lowered = pc.utf8_lower(texts.fill_null(""))
        tokens = TokenizedTexts.of(
            pc.replace_substring_regex(self.lowered, _UNICODE_PUNCTUATION, " "),
            PUNCTUATION_DELIMITERS,
        )
        self.terms, self.term_nos = tokens.encoded()
        self.owners = tokens.owners()
        self.n_words = tokens.counts

    def term_hashes(self) -> np.ndarray:
        return TokenizedTexts.of(self.terms, PUNCTUATION_DELIMITERS).hashes()

    def forms(self) -> list[pa.Array]:
        """Return the lexicon lookup keys for each term: the term itself and its stem at each of ``STEM_LENGTHS``."""
        stems = (
            pc.utf8_slice_codeunits(self.terms, 0, length) for length in STEM_LENGTHS
        )
        return [
            self.terms,
            *(pc.binary_join_element_wise(stem, STEM_WILDCARD, "") for stem in stems),
        ]


@dataclass(frozen=True)
class LabelingFunctions:
    """Toxicity labeling functions: two per lexicon (any match and frequent matches) and one per pattern.

    Each function either votes "toxic" or abstains. Stem lengths must be in ``STEM_LENGTHS``.
    """

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=lambda: LEXICONS)
    patterns: Mapping[str, str] = field(default_factory=lambda: PATTERNS)

    @property
    def names(self) -> list[str]:
        """The labeling function names, in vote order."""
        mention_names = [f"mentions {name}" for name in self.lexicons]
        return [
            *mention_names,
            *self.patterns,
            *(f"dwells on {name}" for name in self.lexicons),
        ]

    def knowing(self, entries: pa.Array) -> LabelingFunctions:
        """Return a copy extended with the mined entries that ``with_lexicon_entries`` matched for a batch of texts."""
        mined_entries: dict[str, list[str]] = {}
        for entry in filter(
            None, pc.unique(pc.list_flatten(pc.split_pattern(entries, " "))).to_pylist()
        ):
            mined_entries.setdefault(_MINED_LEXICON_NAMES[int(entry[0])], []).append(
                entry[1:]
            )
        extended_lexicons = {
            name: [*self.lexicons[name], *new_entries]
            for name, new_entries in mined_entries.items()
        }
        return LabelingFunctions({**self.lexicons, **extended_lexicons}, self.patterns)

    def hits(self, tokenized: TokenizedBatch) -> np.ndarray:
        """Return one row per text: a matching token count per lexicon, followed by a 0/1 flag per pattern."""
        entry_masks: dict[str, int] = {}
        for bit, lexicon in enumerate(self.lexicons.values()):
            entry_masks |= {
                entry: entry_masks.get(entry, 0) | 1 << bit for entry in lexicon
            }
        entries = pa.array(entry_masks, pa.string())
        masks = np.array([*entry_masks.values(), 0])
        forms = tokenized.forms()
        token_masks = np.bitwise_or.reduce(
            [masks[lookup_indices(form, entries)] for form in forms]
        )[tokenized.term_nos]
        hit_indices = np.flatnonzero(token_masks)
        counts = [
            np.bincount(
                tokenized.owners[hit_indices],
                token_masks[hit_indices] >> bit & 1,
                len(tokenized.n_words),
            )
            for bit in range(len(self.lexicons))
        ]
        matches = (
            pc.match_substring_regex(tokenized.lowered, pattern)
            for pattern in self.patterns.values()
        )
        return np.column_stack(
            [*counts, *(match.to_numpy(zero_copy_only=False) for match in matches)]
        ).astype(float)

    def ballots(self, hits: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return a vote bitmask for each text, with one bit per labeling function."""
        is_frequent = (
            hits[:, : len(self.lexicons)]
            >= np.maximum(_DWELLING_HITS, _DWELLING_SHARE * n_words)[:, None]
        )
        return np.hstack([hits > 0, is_frequent]) @ (1 << np.arange(len(self.names)))


def mine_lexicons(
    labeled_df: DataFrame, max_broadcast_entries: int
) -> tuple[dict[str, list[str]], DataFrame | None]:
    """Mine lexicons of words and stems that indicate toxicity from all rows of ``labeled_df`` (text, toxic).

    In toxic documents, a word is counted once per distinct preceding word, so a heavily duplicated text cannot make
    its harmless words look toxic. An entry's log-likelihood ratio must exceed the highest expected by chance.

    Return the top ``max_broadcast_entries`` entries as lists, and the rest as a DataFrame for ``with_lexicon_entries``
    (None if there are no more). The lists are empty unless the input has both toxic and clean documents.
    """
    usage_df = map_batches(
        labeled_df.select("text", "toxic"),
        _count_word_usage,
        "word string, before bigint, n_clean bigint",
    )
    contexts_df = usage_df.groupBy("word", "before").agg(
        F.sum("n_clean").alias("n_clean")
    )
    sums = [F.sum(name).alias(name) for name in ("n_toxic", "n_clean")]
    words_df = materialize_as_parquet(
        contexts_df.groupBy("word").agg(count("before").alias("n_toxic"), sums[1]),
        "toxic-words",
    )
    n_toxic, n_clean, vocab_size = words_df.agg(*sums, count("*")).first()
    lexicons = {name: [] for name in _MINED_LEXICON_NAMES}
    if not n_toxic or not n_clean:
        return lexicons, None

    stems = (
        when(F.length("word") >= n, concat(substring("word", 1, n), lit(STEM_WILDCARD)))
        for n in STEM_LENGTHS
    )
    entries_df = (
        words_df.withColumn("entry", explode(array("word", *stems)))
        .dropna()
        .groupBy("entry")
        .agg(*sums)
    )
    base_rate = n_toxic / (n_toxic + n_clean)
    toxic_rate = col("n_toxic") / (col("n_toxic") + col("n_clean"))
    score = _log_likelihood_term(
        "n_toxic", toxic_rate / base_rate
    ) + _log_likelihood_term("n_clean", (1 - toxic_rate) / (1 - base_rate))
    significant_df = entries_df.filter(
        (toxic_rate >= _LIKELY_SHARE)
        & (toxic_rate > base_rate)
        & (score > math.log(vocab_size))
    )
    lexicon_col = 2 * (toxic_rate < _SURE_SHARE).cast("int") + col("entry").endswith(
        STEM_WILDCARD
    ).cast("int")
    mined_df = materialize_as_parquet(
        significant_df.select(
            "entry", lexicon_col.alias("lexicon"), score.alias("evidence")
        ),
        "mined-entries",
    )
    top_entries = (
        mined_df.orderBy(desc("evidence"), "entry")
        .limit(max_broadcast_entries + 1)
        .collect()
    )
    for entry, lexicon_index, _ in top_entries[:max_broadcast_entries]:
        lexicons[_MINED_LEXICON_NAMES[lexicon_index]].append(entry)
    if len(top_entries) <= max_broadcast_entries:
        return lexicons, None
    cutoff_entry, _, cutoff_score = top_entries[-1]
    overflow_df = mined_df.filter(
        (col("evidence") < cutoff_score)
        | (col("evidence") == cutoff_score) & (col("entry") >= cutoff_entry)
    )
    return lexicons, overflow_df.drop("evidence")


def with_lexicon_entries(
    documents: DataFrame, lexicon_df: DataFrame | None
) -> DataFrame:
    """Add ``ENTRIES_COLUMN`` to ``documents`` (doc_id, text), listing the entries of ``lexicon_df`` found in each text.

    Entries are space-separated and prefixed with their one-digit lexicon index, as ``LabelingFunctions.knowing``
    expects. If ``lexicon_df`` is None, the column is empty and no shuffle occurs.
    """
    if lexicon_df is None:
        return documents.withColumn(ENTRIES_COLUMN, lit(""))
    keyed_df = documents.withColumn("_text_key", xxhash64(text_or_empty()))
    forms_df = map_batches(
        keyed_df.select("_text_key", text_or_empty().alias("text")),
        _extract_word_forms,
        "_text_key bigint, entry string",
    )
    entries_col = concat_ws(
        " ", collect_set(concat(col("lexicon").cast("string"), "entry"))
    ).alias(ENTRIES_COLUMN)
    matched_df = (
        look_up(forms_df, lexicon_df, "entry", salt_by="_text_key")
        .groupBy("_text_key")
        .agg(entries_col)
    )
    joined_df = look_up(
        keyed_df,
        materialize_as_parquet(matched_df, "used-entries"),
        "_text_key",
        "left",
        salt_by="doc_id",
    )
    return joined_df.drop("_text_key").fillna({ENTRIES_COLUMN: ""})


def _extract_word_forms(batches: Batches) -> Batches:
    """Yield the lexicon lookup keys (word and stems) for each distinct word in each text."""
    for batch in in_pieces(batches):
        tokenized = TokenizedBatch(batch["text"])
        n_terms = max(len(tokenized.terms), 1)
        text_indices, term_indices = np.divmod(
            np.unique(tokenized.owners * n_terms + tokenized.term_nos), n_terms
        )
        for form in tokenized.forms():
            yield pa.record_batch(
                {
                    "_text_key": batch["_text_key"].take(text_indices),
                    "entry": form.take(term_indices),
                }
            )


def _log_likelihood_term(count_col: str, ratio: Column) -> Column:
    """Return one class's contribution to a binomial log-likelihood ratio."""
    return when(col(count_col) > 0, col(count_col) * ln(ratio)).otherwise(0.0)


def _count_word_usage(batches: Batches) -> Batches:
    """Yield word counts for clean texts, and each word with the hash of its preceding word for toxic texts."""
    for batch in in_pieces(batches):
        tokenized = TokenizedBatch(batch["text"])
        toxic_mask = batch["toxic"].to_numpy(zero_copy_only=False)[tokenized.owners]
        n_clean = np.bincount(
            tokenized.term_nos[~toxic_mask], minlength=len(tokenized.terms)
        )
        clean_indices = np.flatnonzero(n_clean)
        yield pa.record_batch(
            {
                "word": tokenized.terms.take(clean_indices),
                "before": pa.nulls(len(clean_indices), pa.int64()),
                "n_clean": n_clean[clean_indices],
            }
        )
        # The first word of a text is treated as its own predecessor.
        positions = np.flatnonzero(toxic_mask)
        prev_positions = np.where(
            (positions > 0)
            & (tokenized.owners[positions - 1] == tokenized.owners[positions]),
            positions - 1,
            positions,
        )
        prev_hashes = tokenized.term_hashes().view(np.int64)[
            tokenized.term_nos[prev_positions]
        ]
        yield pa.record_batch(
            {
                "word": tokenized.terms.take(tokenized.term_nos[positions]),
                "before": prev_hashes,
                "n_clean": np.zeros_like(prev_hashes),
            }
        )

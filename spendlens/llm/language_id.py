"""Language identification for web pages by Bayesian fusion of four kinds of evidence.

    P(language | page)  ∝  P(text | language) · P(declared language | language) · P(language | address)

The text likelihood comes from byte trigram counts over all labelled documents. The URL prior is estimated from the
pages themselves by grouped aggregation, with hierarchical smoothing: all pages, the top-level domain (TLD), the
domain, the host. Each level excludes the votes of the next, so no page is counted twice or votes for itself.
The text likelihood dominates for long pages, while pages with little text rely on their markup and URL prior.
"""

import html
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    expr,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    transform,
    trim,
    when,
    zip_with,
)

from spendlens.distributed.checkpoints import checkpoint
from spendlens.distributed.joins import lookup_join
from spendlens.functions.evaluation import with_column_evaluated_once
from spendlens.llm.batches import (
    Columns,
    parse_arrow_schema,
    to_list_array,
    to_record_batch,
    iter_slices,
    sanitize_text,
    with_arrow_columns,
)
from spendlens.llm.words import (
    HASH_MULTIPLIER,
    NON_ALPHANUMERIC_BYTES,
    normalize_text,
    byte_mask,
    texts_to_buffer,
)

UNDETERMINED = "und"
# Country-code TLDs that have one predominant language.
TLDS_BY_LANGUAGE = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy", "ve"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_BUCKET_BITS = 16
_MAX_LANGUAGES = 256
_TRIGRAM_SMOOTHING = 0.01
_TRIGRAM_COUNT_SCHEMA = "lang string, bucket int, count long"
_BOILERPLATE_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|template|nav|footer)\b.*?(?:</\1\s*>|\z)|<[^<>]*+>|&#\d{9,}"
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*?content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_DOMAIN_PATTERN = (
    r"(?<![^.])([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
)


@dataclass(frozen=True)
class FusionConfig:
    """The assumed accuracy of each kind of evidence. `smoothing` is the parent level's pseudo-count, in pages."""

    declaration_accuracy: float = 0.9
    suffix_accuracy: float = 0.8
    smoothing: float = 5.0
    usual_suffixes: Mapping[str, tuple[str, ...]] = field(
        default_factory=TLDS_BY_LANGUAGE.copy
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and each text's offsets into that array."""
    data, offsets = texts_to_buffer(normalize_text(texts))
    is_letter = ~byte_mask(data, NON_ALPHANUMERIC_BYTES + b"0123456789")
    letters = data * is_letter
    padding = np.zeros(1, np.uint8)
    before = np.concatenate([padding, letters])
    after = np.concatenate([letters, padding])
    before[offsets] = after[offsets] = 0
    indices = np.flatnonzero(is_letter)
    trigrams = (
        before[indices].astype(np.uint32) << 16
        | letters[indices].astype(np.uint32) << 8
        | after[1:][indices]
    )
    return trigrams * np.uint32(
        HASH_MULTIPLIER >> 32
    ) >> 32 - _BUCKET_BITS, indices.searchsorted(offsets)


@dataclass(frozen=True)
class TrigramModel:
    """Log-probabilities of trigram hash buckets, with one row per entry in `languages`."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return one row of log-likelihoods per text, divided by three because each byte occurs in three trigrams."""
        buckets, offsets = _hash_trigrams(texts)
        non_empty = np.diff(offsets) > 0
        sums = np.zeros((len(texts), len(self.languages)))
        for i, log_probs in enumerate(self.log_probabilities):
            sums[non_empty, i] = np.add.reduceat(
                log_probs[buckets], offsets[:-1][non_empty], dtype=np.float64
            )
        return sums / 3


def train_trigram_model(docs: DataFrame) -> TrigramModel:
    """Train on the full `text` of every row that has a `lang`. Raises ValueError for more than 256 languages."""
    schema = parse_arrow_schema(_TRIGRAM_COUNT_SCHEMA)
    num_buckets = 1 << _BUCKET_BITS

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for chunk in (chunk for batch in batches for chunk in iter_slices(batch)):
            for language in pc.unique(chunk["lang"]):
                buckets, _ = _hash_trigrams(
                    chunk["text"].filter(pc.equal(chunk["lang"], language))
                )
                totals[language.as_py()] += np.bincount(buckets, minlength=num_buckets)
        for language, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield to_record_batch(
                [pa.repeat(language, len(seen)), seen, counts[seen]], schema
            )

    labelled_df = docs.select(
        lower(trim("lang")).alias("lang"), sanitize_text().alias("text")
    ).filter("lang != ''")
    counts_df = checkpoint(
        labelled_df.mapInArrow(count_trigrams, _TRIGRAM_COUNT_SCHEMA)
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("n"))
    )
    languages = sorted(
        row.lang for row in counts_df.select("lang").distinct().take(_MAX_LANGUAGES + 1)
    )
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(f"A model can hold {_MAX_LANGUAGES} languages at most")
    if not languages:
        return TrigramModel([UNDETERMINED], np.zeros((1, num_buckets), np.float32))
    table = counts_df.toArrow()
    probs = np.zeros((len(languages), num_buckets))
    language_indices = pc.index_in(table["lang"], pa.array(languages)).to_numpy()
    probs[language_indices, table["bucket"].to_numpy()] = table["n"].to_numpy()
    probs /= probs.sum(axis=1, keepdims=True)
    return TrigramModel(
        languages,
        np.log(
            (1 - _TRIGRAM_SMOOTHING) * probs + _TRIGRAM_SMOOTHING / num_buckets,
            dtype=np.float32,
        ),
    )


def _extract_page_evidence(
    pages: DataFrame, model: TrigramModel, config: FusionConfig
) -> DataFrame:
    """Extract each page's URL components and `votes`: likelihoods normalized to sum to 1, or zeros if no evidence."""
    languages = pa.array(model.languages)
    odds = (
        config.declaration_accuracy
        / (1 - config.declaration_accuracy)
        * max(1, len(languages) - 1)
    )

    def compute_votes(content: pa.Array, declared_language: pa.Array) -> Columns:
        scores = model.log_likelihoods(
            pa.array(map(html.unescape, content.to_pylist()), pa.string())
        )
        has_text = scores.any(axis=1)
        text_language = languages.take(pa.array(scores.argmax(axis=1), mask=~has_text))
        declared_indices = (
            pc.index_in(declared_language, languages).fill_null(-1).to_numpy()
        )
        scores += np.log(odds) * (
            declared_indices[:, None] == np.arange(len(languages))
        )
        votes = np.exp(scores - scores.max(axis=1, keepdims=True))
        votes *= ((has_text | (declared_indices >= 0)) / votes.sum(axis=1))[:, None]
        return [
            text_language,
            to_list_array(np.arange(len(votes) + 1) * len(languages), votes.ravel()),
        ]

    def extract_or_null(text: Column | str, pattern: str) -> Column:
        return nullif(regexp_extract(text, pattern, 1), lit(""))

    parsed_df = pages.select(
        "page_id",
        rtrim(extract_or_null(lower("url"), _HOST_PATTERN), lit(".")).alias("host"),
        lower(
            coalesce(
                *(
                    extract_or_null("html", pattern)
                    for pattern in _LANG_DECLARATION_PATTERNS
                )
            )
        ).alias("declared_language"),
        regexp_replace(sanitize_text("html"), _BOILERPLATE_PATTERN, " ").alias(
            "content"
        ),
    )
    output_schema = "text_language string, votes array<double>"
    scored_df = with_arrow_columns(
        parsed_df, ["content", "declared_language"], compute_votes, output_schema
    )
    suffix = extract_or_null("host", r"\.([^.0-9][^.]*)$")
    domain = coalesce(
        when(suffix.isNotNull(), extract_or_null("host", _DOMAIN_PATTERN)), "host"
    )
    return scored_df.drop("content").withColumns({"domain": domain, "suffix": suffix})


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _with_normalized_weights(
    df: DataFrame, output_col: str, weights: Column
) -> DataFrame:
    """Set `output_col` to the `weights` array, normalized to sum to 1."""
    df = with_column_evaluated_once(
        with_column_evaluated_once(df, output_col, weights),
        "weight",
        _array_sum(output_col),
    )
    return df.withColumn(
        output_col, transform(output_col, lambda x: x / col("weight"))
    ).drop("weight")


def _update_prior(
    df: DataFrame, votes_col: str, excluded_col: str, smoothing: float
) -> DataFrame:
    """Update `prior` with one level's votes, subtracting the child level's votes in `excluded_col`."""
    net_votes = zip_with(
        votes_col,
        excluded_col,
        lambda total, excluded: greatest(total - excluded, lit(0.0)),
    )
    return _with_normalized_weights(
        df,
        "prior",
        zip_with(net_votes, "prior", lambda count, prior: count + smoothing * prior),
    )


def _with_priors(
    evidence_df: DataFrame, languages: list[str], config: FusionConfig
) -> DataFrame:
    """Add each page's `prior`. Votes are partially aggregated within each task, so large hosts do not cause skew."""

    def sum_votes(votes_col: str, output_col: str) -> Column:
        return array(*(F.sum(col(votes_col)[i]) for i in range(len(languages)))).alias(
            output_col
        )

    hosts_df = checkpoint(
        evidence_df.groupBy("suffix", "domain", "host").agg(
            sum_votes("votes", "host_votes")
        )
    )
    global_prior = 1 + np.array(
        [
            votes or 0
            for votes in hosts_df.agg(sum_votes("host_votes", "votes")).first().votes
        ],
        float,
    )
    global_prior /= global_prior.sum()

    base_prior = lit(global_prior.tolist())
    for i, language in enumerate(languages):
        if suffixes := config.usual_suffixes.get(language):
            suffix_prior = (
                1 - config.suffix_accuracy
            ) * global_prior + config.suffix_accuracy * np.eye(len(languages))[i]
            base_prior = when(
                col("suffix").isin(*suffixes), lit(suffix_prior.tolist())
            ).otherwise(base_prior)

    priors_df = hosts_df.filter("host is not null").withColumn("prior", base_prior)
    for level in ("suffix", "domain"):
        priors_df = lookup_join(
            priors_df,
            hosts_df.groupBy(level).agg(sum_votes("host_votes", f"{level}_votes")),
            [level],
        )
    # Hosts without a TLD, such as IP addresses, are unrelated, so do not pool their votes.
    priors_df = priors_df.withColumn(
        "suffix_votes", expr("if(suffix is null, domain_votes, suffix_votes)")
    )
    priors_df = _update_prior(
        priors_df, "suffix_votes", "domain_votes", config.smoothing
    )
    priors_df = _update_prior(priors_df, "domain_votes", "host_votes", config.smoothing)

    pages = lookup_join(
        evidence_df, priors_df.select("host", "host_votes", "prior"), ["host"], "left"
    ).withColumns(
        {
            "prior": coalesce("prior", lit(global_prior.tolist())),
            "host_votes": coalesce("host_votes", "votes"),
        }
    )
    return _update_prior(pages, "host_votes", "votes", config.smoothing)


def identify_languages(
    pages: DataFrame, model: TrigramModel, config: FusionConfig = FusionConfig()
) -> DataFrame:
    """Return the most probable `language` and its `probability` for each row of `page_id`, `url` and `html`.

    The output also includes `host` and the prediction from each source of evidence: `text_language`,
    `declared_language` and `address_language`. Evidence that is missing or names a language unknown to the model is
    ignored, and a page with no evidence gets the most common language. Ties are broken alphabetically. A model trained
    without labelled text returns "und" for every page.
    """

    def argmax_language(weights_col: str) -> Column:
        return element_at(
            lit(model.languages),
            array_position(weights_col, array_max(weights_col)).cast("int"),
        )

    pages = _with_priors(
        checkpoint(_extract_page_evidence(pages, model, config)),
        model.languages,
        config,
    )
    joint_probs = zip_with(
        "votes", "prior", lambda likelihood, prior: likelihood * prior
    )
    return _with_normalized_weights(
        pages,
        "posterior",
        when(array_max("votes") > 0, joint_probs).otherwise(col("prior")),
    ).select(
        "page_id",
        argmax_language("posterior").alias("language"),
        array_max("posterior").alias("probability"),
        "host",
        "text_language",
        "declared_language",
        argmax_language("prior").alias("address_language"),
    )

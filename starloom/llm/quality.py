"""Quality rules with cutoffs calibrated to bound the false rejection rate.

The candidate cutoffs form a predefined grid in which every rule gets stricter at each step. The
labelled documents are used only as a holdout set. In each stratum, a step is certified if the exact
binomial (Clopper-Pearson) upper bound on its share of rejected good documents is within the limit.

Multiple testing is handled in two ways. The error probability is split equally across strata
(Bonferroni). Steps are nested, so certifying them in order is fixed-sequence testing and needs no
further correction. Any certified step may therefore be chosen (Bates et al., 2021; Angelopoulos
et al., "Learn then Test", 2021).

Only the holdout metrics are shuffled. The rules are then applied without shuffling any text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    arrays_zip,
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    flatten,
    get,
    getbit,
    greatest,
    inline,
    length,
    lit,
    pmod,
    reflect,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starloom.llm.columns import (
    WORD_PATTERN,
    extract_fields,
    evaluate_once,
    text_or_empty,
    expand_column,
    unique_column_name,
)
from starloom.llm.findings import ROW_KEY, analysis, row_key_columns
from starloom.operators.lookup import Lookup, attach
from starloom.sources.scratch import checkpoint

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_word_lines",
)

_VERDICT_COLUMNS = (
    *METRIC_COLUMNS,
    "base_failed",
    "kept",
    "failed_rules",
    "risk_bound",
)
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NGRAM_SIZE = 3
_BISECTION_STEPS = 40

# Number of 64-bit cells in the bitmap of labelled ids: 512 KiB, regardless of the label count.
_BITMAP_CELLS = 1 << 16


@dataclass(frozen=True)
class QualityRule:
    """A SQL score expression over ``METRIC_COLUMNS``, with positive cutoffs for both ends of the grid.

    The cutoff is a maximum if ``strict`` is below ``lenient``, and a minimum otherwise.
    """

    name: str
    score: str
    lenient: float
    strict: float

    def cutoff(self, strictness: Column) -> Column:
        """Interpolate the cutoff geometrically for a strictness between 0 and 1."""
        return self.lenient * F.pow(lit(self.strict / self.lenient), strictness)

    def fails(self, cutoff: Column) -> Column:
        """Return whether the score violates ``cutoff``."""
        return (
            expr(self.score) > cutoff
            if self.strict < self.lenient
            else expr(self.score) < cutoff
        )


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 1.0, 0.02),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_word_lines)", 0.9, 0.3),
    QualityRule("repeated_phrases", "try_divide(n_repeat_words, n_words)", 0.5, 0.25),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 20.0, 10.0),
    QualityRule("short_words", "try_divide(word_chars, n_words)", 1.5, 3.0),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Thresholds for the base rules and the guarantee required of the calibrated rules.

    With probability ``confidence``, in all strata at once, the rules reject at most ``max_false_rejection``
    of the good documents that pass the base rules. This assumes the labelled documents are a random sample.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    min_words: int = 50
    max_repeat_percent: int = 50
    rules: Sequence[QualityRule] = RULES
    n_steps: int = 32


def _sorted_ngrams(words: Column) -> Column:
    """Return all word n-grams with their positions, sorted so that duplicates are adjacent."""
    n_ngrams = greatest(size(words) - _NGRAM_SIZE + 1, lit(0))
    ngrams = arrays_zip(
        *(F.slice(words, offset + 1, n_ngrams) for offset in range(_NGRAM_SIZE))
    )
    positions = F.slice(sequence(lit(0), n_ngrams), 1, n_ngrams)
    return sort_array(arrays_zip(ngrams.alias("words"), positions.alias("at")))


def _count_repeated_words(ngrams: Column) -> Column:
    def word_positions(index: Column) -> Column:
        return sequence(ngrams[index]["at"], ngrams[index]["at"] + _NGRAM_SIZE - 1)

    indexes = sequence(lit(0), size(ngrams))
    duplicate_indexes = F.filter(
        indexes,
        lambda index: get(ngrams, index)["words"] == get(ngrams, index + 1)["words"],
    )
    repeated_positions = transform(
        duplicate_indexes,
        lambda index: concat(word_positions(index), word_positions(index + 1)),
    )
    return size(array_distinct(flatten(repeated_positions)))


def compute_quality_metrics(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return each ``row`` with its ``doc_id, row_hash, stratum``, the ``METRIC_COLUMNS`` and ``base_failed``."""
    words, lines = col("words"), col("lines")
    tokenized = (
        docs.select(struct("*"), *row_key_columns(), policy.stratum, text_or_empty())
        .toDF("row", *ROW_KEY, "stratum", "text")
        .withColumn(
            "words", evaluate_once(regexp_extract_all("text", lit(WORD_PATTERN), 0))
        )
        .withColumn("n_words", size(words))
        .withColumn("word_chars", length(concat_ws("", words)))
        .withColumn("n_symbols", regexp_count("text", lit(_SYMBOL_PATTERN)))
        .withColumn("windows", evaluate_once(_sorted_ngrams(words)))
        .withColumn(
            "n_repeat_words", evaluate_once(_count_repeated_words(col("windows")))
        )
        .withColumn(
            "lines",
            evaluate_once(
                F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
            ),
        )
        .withColumns(
            {
                "n_word_lines": size(lines),
                "n_dup_lines": size(lines) - size(array_distinct(lines)),
            }
        )
    )
    metrics = tokenized.select(
        "row", *ROW_KEY, "stratum", *(col(name).cast("long") for name in METRIC_COLUMNS)
    )
    is_repetitive = 100 * col("n_repeat_words") > policy.max_repeat_percent * col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (col("n_words") < policy.min_words) | is_repetitive
    )


def binomial_upper_bound(n_events: Column, n_trials: Column, alpha: float) -> Column:
    """Compute the Clopper-Pearson upper bound at significance level ``alpha``; 1 if every trial was an event."""

    def bisect_step(low: Column, step: Column) -> Column:
        rate = low + F.pow(lit(0.5), step)
        beta_params = (
            (n_trials - n_events).cast("double"),
            (n_events + 1).cast("double"),
        )
        tail_prob = reflect(
            lit("org.apache.commons.math3.special.Beta"),
            lit("regularizedBeta"),
            1 - rate,
            *beta_params
        )
        return when(tail_prob.cast("double") > alpha, rate).otherwise(low)

    low = aggregate(sequence(lit(1), lit(_BISECTION_STEPS)), lit(0.0), bisect_step)
    return when(n_events < n_trials, low + 0.5**_BISECTION_STEPS).otherwise(1.0)


def _prefilter_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Select all labelled rows, plus some false positives, using a bitmap of hashed ids to avoid a shuffle.

    Millions of labels saturate the bitmap. That slows down metric computation but does not affect results.
    """
    id_hash = xxhash64(col("doc_id").cast("long"))
    cell = pmod(shiftright(id_hash, 6), lit(_BITMAP_CELLS))
    bit = pmod(id_hash, lit(64)).cast("int")
    bitmask = bit_or(call_function("shiftleft", lit(1).cast("long"), bit))
    bitmap = labels.groupBy(cell.alias("_cell")).agg(bitmask.alias("_marks"))
    return docs.join(
        broadcast(bitmap),
        (cell == col("_cell")) & (getbit("_marks", bit) == 1),
        "left_semi",
    )


def _build_holdout(metrics: DataFrame, labels: DataFrame) -> DataFrame:
    """Return labelled texts that pass the base rules, deduplicated because copies are not independent trials."""
    doc_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    labelled = metrics.filter(~col("base_failed")).join(doc_labels, "doc_id")
    return labelled.groupBy("stratum", "row_hash", *METRIC_COLUMNS).agg(
        F.max("quality").cast("boolean").alias("good")
    )


def calibrate(
    metrics: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the ``cutoffs``, ``risk_bound`` and holdout counts for each ``stratum`` with a certified step.

    The selected step maximizes bad documents rejected minus good documents rejected. Ties resolve to
    the middle step, which leaves a margin on both sides.
    """
    strictness = col("step") / max(policy.n_steps - 1, 1)
    is_good = col("good")
    is_rejected = array_contains(
        array(*(rule.fails(rule.cutoff(strictness)) for rule in policy.rules)), True
    )
    trials = _build_holdout(metrics, labels).withColumn(
        "step", explode(sequence(lit(0), lit(policy.n_steps - 1)))
    )
    step_counts = checkpoint(
        trials.groupBy("stratum", "step").agg(
            count_if(is_good).alias("n_good"),
            count_if(is_rejected & is_good).alias("n_good_rejected"),
            count_if(is_rejected & ~is_good).alias("n_bad_rejected"),
        )
    )
    n_strata = max(step_counts.count() // policy.n_steps, 1)
    risk_bound = binomial_upper_bound(
        col("n_good_rejected"), col("n_good"), (1 - policy.confidence) / n_strata
    )
    certified = step_counts.withColumn("risk_bound", risk_bound).filter(
        col("risk_bound") <= policy.max_false_rejection
    )

    stat_columns = ("risk_bound", "n_good", "n_good_rejected", "n_bad_rejected")
    candidate = struct(
        (col("n_good_rejected") - col("n_bad_rejected")).alias("loss"),
        "step",
        *stat_columns
    )
    ranked = certified.groupBy("stratum").agg(
        sort_array(collect_list(candidate)).alias("options")
    )
    best_steps = F.filter(
        "options", lambda step: step["loss"] == col("options")[0]["loss"]
    )
    selected = ranked.select(
        "stratum",
        inline(F.slice(best_steps, ceil(size(best_steps) / 2).cast("int"), 1)),
    )
    cutoffs = struct(
        *(rule.cutoff(strictness).alias(rule.name) for rule in policy.rules)
    )
    return selected.select("stratum", cutoffs.alias("cutoffs"), *stat_columns)


def fit_cutoffs(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Run :func:`calibrate` on all labelled documents. The result can be stored and applied to new documents."""
    with analysis(docs.sparkSession):
        candidates = _prefilter_labelled(
            docs.select("doc_id", "text", policy.stratum), labels
        )
        return checkpoint(
            calibrate(
                compute_quality_metrics(candidates, policy).drop("row").distinct(),
                labels,
                policy,
            )
        )


def _compute_verdicts(
    docs: DataFrame, calibration: DataFrame, policy: QualityPolicy
) -> DataFrame:
    cutoffs = Lookup.stored(
        calibration.select("stratum", "cutoffs", "risk_bound"), "stratum"
    )
    strata = docs.select(col(policy.stratum).alias("stratum"))
    failures = (
        when(rule.fails(col("cutoffs")[rule.name]), rule.name) for rule in policy.rules
    )
    return (
        attach(
            compute_quality_metrics(docs, policy), cutoffs, null_safe=True, base=strata
        )
        .withColumn("failed_rules", array_compact(array(*failures)))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )


def apply_cutoffs(
    docs: DataFrame, calibration: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Add the :func:`evaluate_quality` columns using cutoffs from :func:`fit_cutoffs` under the same policy.

    The guarantee holds for documents drawn from the same distribution as the labelled ones.
    """
    temp_column = unique_column_name(docs)
    evaluated = _compute_verdicts(docs, calibration, policy).select(
        "row.*", struct(*_VERDICT_COLUMNS).alias(temp_column)
    )
    return expand_column(evaluated, temp_column, extract_fields(*_VERDICT_COLUMNS))


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Add the ``METRIC_COLUMNS``, ``base_failed``, ``kept``, ``failed_rules`` and the stratum's ``risk_bound``.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Labels with a null are ignored,
    and conflicting ones count as good. Null is treated as its own stratum. If there are too few labels to
    certify a step, ``risk_bound`` is null and only the base rules apply. Null text is treated as empty.
    Each row is evaluated on its own text and stratum, even if its id is null or duplicated.
    """
    return apply_cutoffs(docs, fit_cutoffs(docs, labels, policy), policy)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, unchanged."""
    return (
        _compute_verdicts(docs, fit_cutoffs(docs, labels, policy), policy)
        .filter("kept")
        .select("row.*")
    )

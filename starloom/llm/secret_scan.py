"""Detect credentials in text, including parts that are only sensitive in combination.

A strong candidate is always reported. A weak one, such as a short password, a user name or a server,
is reported only if a complementary candidate occurs nearby in the same scope: a secret for an identifier
or endpoint, and either of those for a secret. Only the candidates' positions are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from starloom.llm.columns import evaluate_once
from starloom.llm.findings import ROW_KEY, RowAnnotations, analysis, select_keyed_texts
from starloom.sources.scratch import stage

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class SecretKind:
    """A detection rule. Candidates are the leftmost non-overlapping ``pattern`` matches that contain an ``accept`` match.

    Both are Java regexes, and ``pattern`` must not match an empty string. ``hints`` are an optional
    prefilter: a text containing none of them cannot yield a reported candidate and is skipped.
    """

    name: str
    role: str
    pattern: str
    strong: bool = False
    accept: str = ""
    hints: tuple[str, ...] = ()


_ASSIGNMENT_OPERATOR_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_PATTERN = r"[A-Za-z0-9+/_.=-]"
_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]*(?<![.-])(?::[0-9]{1,5})?"
_ASSIGNMENT_PATTERN = rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR_PATTERN}{_VALUE_CHAR_PATTERN}+"
_OPAQUE_TOKEN_PATTERN = r"(?<![A-Za-z0-9+/.])[A-Za-z0-9+/]{32,88}+(?![A-Za-z0-9+/])"
_ASSIGNMENT_OPERATORS = (":", "=")


def _build_assignment_pattern(key_pattern: str, value_pattern: str) -> str:
    return (
        rf"(?i)(?<![a-z])(?:{key_pattern}){_ASSIGNMENT_OPERATOR_PATTERN}{value_pattern}"
    )


SECRET_KINDS = (
    SecretKind(
        "assign",
        SECRET,
        _ASSIGNMENT_PATTERN,
        strong=True,
        accept=rf"^\w+{_ASSIGNMENT_OPERATOR_PATTERN}{_VALUE_CHAR_PATTERN}{{6}}",
        hints=_ASSIGNMENT_OPERATORS,
    ),
    SecretKind(
        "access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", strong=True, hints=("AKIA",)
    ),
    SecretKind("hex", SECRET, r"[0-9a-f]{24,}", strong=True),
    SecretKind(
        "short_assign",
        SECRET,
        _ASSIGNMENT_PATTERN,
        accept=rf"^\w+{_ASSIGNMENT_OPERATOR_PATTERN}{_VALUE_CHAR_PATTERN}{{3,5}}$",
        hints=_ASSIGNMENT_OPERATORS,
    ),
    SecretKind(
        "key_assign",
        SECRET,
        _build_assignment_pattern(
            "pwd|pass(?:phrase)?|(?:secret|access)_key", f"{_VALUE_CHAR_PATTERN}{{4,}}"
        ),
        hints=_ASSIGNMENT_OPERATORS,
    ),
    SecretKind(
        "url_login", SECRET, r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", hints=("://",)
    ),
    SecretKind(
        "opaque",
        SECRET,
        _OPAQUE_TOKEN_PATTERN,
        accept=r"^(?=.*[a-z])(?=.*[A-Z]).*[0-9]",
        hints=(*_ASSIGNMENT_OPERATORS, "AKIA"),
    ),
    SecretKind(
        "account",
        IDENTIFIER,
        _build_assignment_pattern(
            "user(?:_?name)?|login|account|client_id", r"[\w.@-]{2,}"
        ),
        hints=_ASSIGNMENT_OPERATORS,
    ),
    SecretKind(
        "url",
        ENDPOINT,
        rf"(?<![a-z])[a-z][a-z0-9+]{{1,15}}://(?:[^\s/@]++@)?{_HOST_PATTERN}",
        hints=("://",),
    ),
    SecretKind(
        "host",
        ENDPOINT,
        _build_assignment_pattern(
            "host(?:name)?|server|endpoint", f"(?![a-z]+://){_HOST_PATTERN}"
        ),
        hints=_ASSIGNMENT_OPERATORS,
    ),
)

# A scope ends at a blank line or before a section header line such as [production].
SCOPE_END_PATTERN = r"\n(?=[\x20\t\r]*+(?:\n|\[[\w\x20.-]++\][\x20\t\r]*+\n))"

_NO_KIND = -1


def _matches(
    kind_index: int, pattern: str, accept: str = "", hints: Sequence[str] = ()
) -> Column:
    """Return each match in column ``text`` with its ``length`` and ``advance``, the distance from the previous match's end to its own."""
    text = col("text")

    def build_match_struct(segment: Column, ordinal: Column) -> Column:
        return struct(
            lit(kind_index).alias("kind"),
            ordinal.alias("ordinal"),
            length(segment["match"]).alias("length"),
            (length(segment["gap"]) + length(segment["match"])).alias("advance"),
            segment["match"].rlike(accept).alias("accepted"),
        )

    gaps = split(text, pattern).alias("gap")
    matches = regexp_extract_all(text, lit(pattern), 0).alias("match")
    passes_prefilter = reduce(or_, map(text.contains, hints), lit(not hints))
    return when(
        passes_prefilter & text.rlike(pattern),
        transform(arrays_zip(gaps, matches), build_match_struct),
    ).otherwise(array())


def _find_candidates(
    docs: DataFrame, kinds: Sequence[SecretKind], scope_end_pattern: str
) -> DataFrame:
    """Return the ``row`` key, ``scope``, ``kind`` index, ``start`` and ``end`` of every candidate."""
    matches = concat(
        *(
            _matches(kind_index, kind.pattern, kind.accept, kind.hints)
            for kind_index, kind in enumerate(kinds)
        )
    )
    matched_docs = (
        select_keyed_texts(docs)
        .withColumn("matches", evaluate_once(matches))
        .filter(size("matches") > 0)
    )
    match_spans = (
        matched_docs.select(
            struct(*ROW_KEY).alias("row"),
            inline(concat("matches", _matches(_NO_KIND, scope_end_pattern))),
        )
        .distinct()
        .repartition("row")
        .withColumn(
            "end",
            F.sum("advance").over(Window.partitionBy("row", "kind").orderBy("ordinal")),
        )
        .filter("accepted")
        .withColumn("start", col("end") - col("length"))
        .withColumn(
            "scope",
            count_if(col("kind") == _NO_KIND).over(
                Window.partitionBy("row").orderBy("start")
            ),
        )
    )
    return match_spans.filter(col("kind") != _NO_KIND).select(
        "row", "scope", "kind", "start", "end"
    )


def _pair_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Add ``partner``, the start of the nearest complementary candidate within ``reach`` characters.

    The interval join is implemented as an equi-join on binned offsets. Candidates of one kind do not
    overlap, so the count per bin is bounded and the cost stays linear even for a text full of credentials.
    """

    def explode_bins(margin: int) -> DataFrame:
        first_bin, last_bin = (
            floor(bound / (reach + 1))
            for bound in (col("start") - margin, col("end") + margin)
        )
        return candidates.withColumn("cell", explode(sequence(first_bin, last_bin)))

    join_keys = ["row", "scope", "cell", "is_secret"]
    probes = explode_bins(reach).withColumn("is_secret", col("role") != SECRET)
    partners = explode_bins(0).withColumn("is_secret", col("role") == SECRET)
    pairs = probes.join(
        partners.select(*join_keys, struct("start", "end").alias("other")).hint(
            "merge"
        ),
        join_keys,
        "left",
    )
    gap = greatest(
        col("other.start") - col("end"), col("start") - col("other.end"), lit(0)
    )
    nearest = F.min(
        when(isnotnull("other") & (gap <= reach), struct(gap, "other.start"))
    )
    return pairs.groupBy(*candidates.columns).agg(nearest["start"].alias("partner"))


def scan_secrets(
    docs: DataFrame,
    kinds: Sequence[SecretKind] = SECRET_KINDS,
    reach: int = 200,
    scope_end_pattern: str = SCOPE_END_PATTERN,
) -> DataFrame:
    """Add ``secrets``: the reported candidates, sorted by start offset and then in the order of ``kinds``.

    Each has a ``kind``, ``role``, ``start`` and exclusive ``end`` in code points. Its ``partner`` is the
    start of the nearest complementary candidate within ``reach`` characters in the same scope, or null
    if there is none. Ties resolve to the earlier one. Candidates of different kinds may overlap. Null
    or empty text yields an empty array.
    """

    def get_kind_field(field: str) -> Column:
        return lit([getattr(kind, field) for kind in kinds])[col("kind")]

    secret = struct(
        get_kind_field("name").alias("kind"), "role", "start", "end", "partner"
    ).alias("secret")
    sorted_secrets = sort_array(collect_list(struct("start", "kind", secret)))["secret"]
    with analysis(docs.sparkSession):
        candidates = stage(_find_candidates(docs, kinds, scope_end_pattern)).withColumn(
            "role", get_kind_field("role")
        )
        reported = _pair_candidates(candidates, reach).filter(
            get_kind_field("strong") | isnotnull("partner")
        )
        findings = RowAnnotations(
            reported.groupBy("row")
            .agg(sorted_secrets.alias("secrets"))
            .select("row.*", "secrets")
        )
    return findings.added_to(
        docs, lambda annotation: {"secrets": coalesce(annotation["secrets"], array())}
    )

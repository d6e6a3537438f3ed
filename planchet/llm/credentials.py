"""Credential detection and redaction, including linking of multi-part credentials.

A credential often has three parts: an identifier, a secret and an endpoint. Some parts can be recognized by their
format alone. Others, such as a user name, a URL or a random-looking token, are harmless in isolation. These weak
candidates are reported only if they form a credential: a secret needs a nearby identifier or endpoint in the same
paragraph, and an identifier or endpoint needs a nearby secret.

Only built-in Spark expressions are used. The text is scanned once, and only match positions are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    expr,
    flatten,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from planchet.llm.documents import (
    DOC_KEY,
    select_key_and_text,
    unwrap_documents,
    attach_findings,
    wrap_documents,
)
from planchet.session import prepare
from planchet.sources.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A regex rule that finds the leftmost non-overlapping matches of ``pattern``, then drops any that fail ``check``."""

    kind: str
    role: str | None
    pattern: str
    check: str | None = None
    is_weak: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

# Matches with the same start offset are reported in this order.
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
        check=r"""^[^:=]*+[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}""",
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", SECRET, r"[0-9a-f]{24,}"),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i:user(?:_?name|_?id)?|login|(?:client|account|app|key)_?id){_ASSIGNMENT_PATTERN}[A-Za-z0-9@_.-]{{3,}}",
        is_weak=True,
    ),
    Detector(
        "opaque",
        SECRET,
        r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}",
        check=r"^(?=[^0-9]*+[0-9])(?=[^a-z]*+[a-z]).[^A-Z]*+[A-Z]",
        is_weak=True,
    ),
    Detector(
        "passphrase",
        SECRET,
        rf"""(?<![A-Za-z])(?i:pwd|pass|pin){_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}""",
        is_weak=True,
    ),
    Detector(
        "url_login", SECRET, r"://[^\s/:@]{1,256}+:[^\s/@]{1,256}+@", is_weak=True
    ),
    Detector(
        "url",
        ENDPOINT,
        r"""(?<![a-z])[a-z]{2,16}+://[^\s"'<>]*[A-Za-z0-9/]""",
        is_weak=True,
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i:host|server|endpoint){_ASSIGNMENT_PATTERN}[A-Za-z0-9-]++\.[\w.:-]*\w",
        is_weak=True,
    ),
)

# A blank line ends a scope (paragraph).
_SCOPE_END_DETECTOR = Detector("scope_end", None, r"\n[\x20\t\r]*+\n")

_MATCHES_TYPE = "array<struct<step: int, length: int, passes: boolean>>"
_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, is_linked: boolean>>"
)


def find_credentials(
    docs: DataFrame, reach: int = 256, detectors: tuple[Detector, ...] = DETECTORS
) -> DataFrame:
    """Add a ``credentials`` column of ``(kind, start, end, is_linked)`` spans, sorted by start offset.

    Offsets are zero-based code point positions, and ``end`` is exclusive. A secret and a non-secret part are linked if
    they are in the same paragraph and at most ``reach`` code points apart. Weak candidates are reported only if linked.

    Null or empty text yields an empty array. All rows are preserved, including duplicates and rows with a null
    ``doc_id``, as are all columns except an existing ``credentials``, which is replaced. Empty input gives empty output.
    """
    if reach < 0:
        raise ValueError("reach must not be negative")
    prepare(docs.sparkSession)
    candidates = materialize(_find_candidates(docs, detectors))
    reported = (
        _find_linked_parts(candidates, reach, detectors)
        .withColumn("is_linked", lit(True))
        .unionByName(
            candidates.filter(~_detector_attribute(detectors, "is_weak")).withColumn(
                "is_linked", lit(False)
            )
        )
        .groupBy(*DOC_KEY, "start", "detector", "end")
        .agg(F.max("is_linked").alias("is_linked"))
    )
    span = struct(
        _detector_attribute(detectors, "kind").alias("kind"),
        "start",
        "end",
        "is_linked",
    )
    spans = sort_array(collect_list(struct("start", "detector", span.alias("span"))))[
        "span"
    ]
    findings = materialize(reported.groupBy(*DOC_KEY).agg(spans.alias("credentials")))
    return attach_findings(docs, findings, "credentials", _SPANS_TYPE)


def redact_credentials(
    docs: DataFrame, marker: str = "[REDACTED]", reach: int = 256
) -> DataFrame:
    """Return all documents with the spans reported by :func:`find_credentials` replaced by ``marker``.

    ``n_chars`` is recomputed for redacted text. Documents without credentials are unchanged.
    """
    annotated = find_credentials(wrap_documents(docs), reach)
    return unwrap_documents(
        annotated, docs, _redact_spans(col("text"), col("credentials"), marker)
    )


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each contiguous range covered by ``spans`` with ``marker``. Return null if there are no spans."""
    # With starts and ends sorted independently, a gap exists exactly where the (k+1)-th start is after the k-th end.
    gap_starts = array_prepend(sort_array(spans["end"]), lit(0).cast("long"))
    gap_ends = array_append(spans["start"], length(text).cast("long"))
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: struct(start.alias("start"), (end - start).alias("length")),
    )
    gaps = F.filter(
        gaps, lambda gap, i: (gap["length"] > 0) | (i == 0) | (i == size(spans))
    )
    segments = transform(
        gaps,
        lambda gap: substr(
            text, (gap["start"] + 1).cast("int"), gap["length"].cast("int")
        ),
    )
    return when(size(spans) > 0, array_join(segments, marker))


def _find_candidates(docs: DataFrame, detectors: tuple[Detector, ...]) -> DataFrame:
    """Return one row per match with its document key, ``detector`` index, ``scope``, ``start`` and ``end``."""
    scanned = select_key_and_text(docs).select(
        *DOC_KEY, "text", array(*map(_extract_matches, detectors)).alias("found")
    )
    # Drop texts without candidates via posexplode: a filter would be pushed down and run the regex scan twice.
    has_candidate = exists(flatten("found"), lambda match: match["passes"])
    with_scopes = when(
        has_candidate, array_append("found", _extract_matches(_SCOPE_END_DETECTOR))
    )
    matches = (
        scanned.select(*DOC_KEY, posexplode(with_scopes).alias("detector", "matches"))
        .select(*DOC_KEY, "detector", posexplode("matches").alias("place", "match"))
        .select(*DOC_KEY, "detector", "place", "match.*")
        .distinct()
    )
    running_window = Window.partitionBy(*DOC_KEY, "detector").orderBy("place")
    spans = matches.withColumn("end", F.sum("step").over(running_window)).filter(
        "passes"
    )
    spans = spans.withColumn("start", col("end") - col("length"))
    is_scope_end = col("detector") == len(detectors)
    scoped = spans.withColumn(
        "scope",
        count_if(is_scope_end).over(Window.partitionBy(*DOC_KEY).orderBy("start")),
    )
    return scoped.filter(~is_scope_end).select(
        *DOC_KEY, "detector", "scope", "start", "end"
    )


def _extract_matches(detector: Detector) -> Column:
    """Return an array with each match's ``step``, ``length`` and whether it ``passes`` the detector's check.

    ``step`` is the distance from the end of the previous match to the end of this one. Spark returns the matched text
    but not its offsets, so these are derived from the lengths of the matches and the gaps between them.
    """

    def passes_check(match: Column) -> Column:
        return match.rlike(detector.check) if detector.check else lit(True)

    def to_match_struct(match: Column, gap: Column) -> Column:
        return struct(length(gap) + length(match), length(match), passes_check(match))

    def to_match_array(matches: Column) -> Column:
        gaps = F.slice(split("text", detector.pattern), 1, size(matches))
        match_structs = zip_with(matches, gaps, to_match_struct).cast(_MATCHES_TYPE)
        return when(exists(matches, passes_check), match_structs).otherwise(
            array().cast(_MATCHES_TYPE)
        )

    # Bind the matches to a lambda variable so the regex is evaluated once, however often they are referenced.
    return transform(
        array(regexp_extract_all("text", lit(detector.pattern), 0)), to_match_array
    )[0]


def _find_linked_parts(
    candidates: DataFrame, reach: int, detectors: tuple[Detector, ...]
) -> DataFrame:
    """Return the candidates that have a complementary part within ``reach``. The result may contain duplicates.

    This is a binned range join on text offsets. One side is exploded to the bins it overlaps and the other to the bins
    within ``reach``, so each candidate is compared only with its neighbours, however many the document contains.
    """

    def explode_bins(margin: int) -> DataFrame:
        bin_size = max(2 * reach, 64)
        bins = expr(
            f"sequence(greatest(start - {margin}, 0) div {bin_size}, (end + {margin}) div {bin_size})"
        )
        return candidates.withColumns(
            {
                "cell": explode(bins),
                "is_secret": _detector_attribute(detectors, "role") == SECRET,
            }
        )

    left = explode_bins(reach).alias("own")
    right = explode_bins(0).alias("other")
    key_conditions = [
        col(f"own.{name}") == col(f"other.{name}")
        for name in (*DOC_KEY, "scope", "cell")
    ]
    is_complementary = expr("own.is_secret != other.is_secret")
    in_range = expr(
        f"other.start <= own.end + {reach} AND own.start <= other.end + {reach}"
    )
    return left.join(
        right, [*key_conditions, is_complementary, in_range], "left_semi"
    ).select(*candidates.columns)


def _detector_attribute(detectors: tuple[Detector, ...], name: str) -> Column:
    """Look up attribute ``name`` of the detector indexed by each row's ``detector`` column."""
    return lit([getattr(detector, name) for detector in detectors])[col("detector")]

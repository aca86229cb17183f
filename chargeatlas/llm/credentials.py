"""Detect and redact secrets and related credential parts in text.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong
(high-confidence) patterns are reported wherever they match. Weak ones, such as a user name or a
short password, are reported only when an interval join finds a complementary part nearby in the
same scope. Everything runs in Spark SQL.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrays_zip,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from chargeatlas.llm.documents import document_key, join_documents, sanitize_text
from chargeatlas.operators.joins import skew_safe_join
from chargeatlas.storage.scratch import materialize, materialized

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

# Maximum gap, in code points, between two paired parts.
MAX_PAIR_DISTANCE = 200
PLACEHOLDER = "[REDACTED]"


class Part(NamedTuple):
    role: str
    pattern: str


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT = rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?"
_SERVICES = "postgres|postgresql|mysql|mongodb|mongodb\\+srv|redis|amqp|ftp|sftp|ssh|smtp|ldap|s3"

# Credential parts by kind. This order breaks ties between spans with the same start offset.
PARTS = {
    "assign": Part(SECRET, _ASSIGNMENT),
    "access": Part(IDENTIFIER, "AKIA[A-Z0-9]{14,}"),
    "hex": Part(SECRET, "[0-9a-f]{16,}"),
    "random": Part(
        SECRET,
        rf"""(?<![^\s"'=:,;(])(?={_TOKEN_CHAR}{{20}})"""
        rf"(?={_TOKEN_CHAR}*?[0-9])(?={_TOKEN_CHAR}*?[a-z])(?={_TOKEN_CHAR}*?[A-Z]){_TOKEN_CHAR}++={{0,2}}",
    ),
    "userinfo": Part(SECRET, r"(?<=://)[^\s/:@]*+:[^\s/@]++(?=@)"),
    "account": Part(
        IDENTIFIER,
        rf"(?<![A-Za-z])(?i:user(?:_?name| ?id)?|login|client_?id|account(?:_?s?id)?){_ASSIGNMENT_OPERATOR}[\w.@-]+",
    ),
    "endpoint": Part(
        ENDPOINT,
        rf"(?<![A-Za-z])(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}(?:[a-z]+://)?{_HOST}"
        rf"|\b(?:(?:{_SERVICES})://|https?://(?=api\.))(?![^\s/]*@){_HOST}"
        rf"|@(?<=://[^\s/]{{1,256}}){_HOST}"
        r"|\b[0-9]{1,3}(?:\.[0-9]{1,3}){3}:[0-9]+",
    ),
}
STRONG_KINDS = ("assign", "access", "hex")

# Assignments with a value below the minimum length are downgraded to this weak kind.
_SHORT_KIND, _LEAST_STRONG_VALUE = "short", 12
_KIND_ORDER = [*PARTS, _SHORT_KIND]

# A scope ends at a blank line, a "---" separator or a config section header.
_SCOPE_END = Part("", r"\n[ \t\r]*+(?=\n|---|\[[^\]\n]++\][ \t\r]*+\n)")


def _extract_matches(kind: str, part: Part) -> Column:
    """Extract a pattern's leftmost, non-overlapping matches, each with the text before it."""
    matches = regexp_extract_all("text", lit(part.pattern), 0)
    segments = arrays_zip(
        split("text", part.pattern).alias("gap"), matches.alias("match")
    )
    return struct(
        lit(kind).alias("kind"), lit(part.role).alias("role"), segments.alias("all")
    )


def _locate_parts(docs: DataFrame) -> DataFrame:
    """Return each candidate's ``document``, ``kind``, ``role``, ``start``, ``end`` and ``scope``.

    Spark's regex extraction returns no offsets, so they are computed as running sums of match and
    gap lengths. Texts without a secret or a strong part have no findings and are filtered first.
    """
    text = col("text")
    prefilter_parts = [
        p for kind, p in PARTS.items() if p.role == SECRET or kind in STRONG_KINDS
    ]
    matches = array(
        *[_extract_matches(*entry) for entry in {**PARTS, "scope": _SCOPE_END}.items()]
    )
    value = regexp_extract("piece.match", _ASSIGNMENT, 1)
    match_lengths = (
        docs.filter(reduce(or_, [text.rlike(part.pattern) for part in prefilter_parts]))
        .select(document_key(), sanitize_text().alias("text"))
        .select("document", inline(matches))
        .select("document", "kind", "role", posexplode("all").alias("place", "piece"))
        .filter("piece.match IS NOT NULL")
        .withColumn("gap", length("piece.gap"))
        .withColumn("length", length("piece.match"))
        .withColumn(
            "is_short", expr("kind = 'assign'") & (length(value) < _LEAST_STRONG_VALUE)
        )
        .drop("piece")
        .distinct()
    )
    kind_window = Window.partitionBy("document", "kind").orderBy("place")
    doc_window = Window.partitionBy("document").orderBy("start")
    return (
        match_lengths.withColumn(
            "end", F.sum(col("gap") + col("length")).over(kind_window)
        )
        .withColumn("start", col("end") - col("length"))
        .withColumn("scope", count_if(col("kind") == "scope").over(doc_window))
        .filter("kind != 'scope'")
        .withColumn("kind", when(col("is_short"), _SHORT_KIND).otherwise(col("kind")))
        .select("document", "kind", "role", "start", "end", "scope")
    )


def _filter_paired_parts(
    weak_parts: DataFrame, parts: DataFrame, max_distance: int
) -> DataFrame:
    """Keep the weak parts that form a secret/non-secret pair within ``max_distance``.

    Intervals are binned at about that width, turning the range join into an equi-join. Matches
    of one kind do not overlap, so each bin holds few parts no matter how many a text has.
    """

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        bounds = (
            f"({bound}) div {max_distance + 1}"
            for bound in (f"start - {margin}", f"end + {margin}")
        )
        return df.withColumn("bin", explode(sequence(*map(expr, bounds))))

    join_condition = expr(
        "weak.document = other.document AND weak.scope = other.scope AND weak.bin = other.bin"
        f" AND (weak.role = '{SECRET}') != (other.role = '{SECRET}')"
        f" AND greatest(weak.start - other.end, other.start - weak.end) BETWEEN 0 AND {max_distance}"
    )
    # Force a sort-merge join: Spark would estimate the broadcast size from the unexploded rows.
    other_parts = explode_bins(parts, max_distance).hint("merge").alias("other")
    return (
        explode_bins(weak_parts, 0)
        .alias("weak")
        .join(other_parts, join_condition, "semi")
        .drop("bin")
    )


def find_spans(docs: DataFrame, max_distance: int = MAX_PAIR_DISTANCE) -> DataFrame:
    """Return each reported part's ``document``, ``kind``, ``role``, ``start`` and ``end``.

    Offsets are zero-based, end-exclusive and in code points. Spans of different kinds may overlap.
    """
    with materialized(_locate_parts(docs)) as parts:
        is_strong = col("kind").isin(*STRONG_KINDS)
        paired_parts = _filter_paired_parts(
            parts.filter(~is_strong), parts, max_distance
        ).distinct()
        return materialize(
            parts.filter(is_strong).unionByName(paired_parts).drop("scope")
        )


def scan_secrets(docs: DataFrame, max_distance: int = MAX_PAIR_DISTANCE) -> DataFrame:
    """Return each row's ``doc_id`` and the sorted ``spans`` (kind, start, end) in its full text.

    Null and empty texts have no spans. Each row is evaluated on its own text even if its id is
    null or not unique, and duplicate rows are preserved. Other columns are ignored, and empty
    input returns no rows. Only offsets are shuffled, never texts.
    """
    rank = array_position(lit(_KIND_ORDER), col("kind")).alias("rank")
    sorted_spans = sort_array(collect_list(struct("start", rank, "end", "kind")))
    spans = transform(sorted_spans, lambda span: span.dropFields("rank")).alias("spans")
    spans_by_doc = find_spans(docs, max_distance).groupBy("document").agg(spans)
    return skew_safe_join(
        docs.select(document_key()), spans_by_doc, ["document"]
    ).selectExpr("document.doc_id", "coalesce(spans, array()) AS spans")


def _find_unredacted_ranges(spans: DataFrame) -> DataFrame:
    """Return the gaps before and between spans (``stretches``) and the tail offset (``rest``)."""
    doc_window = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = "(coalesce(covered, 0) AS first, start - coalesce(covered, 0) AS length)"
    gap = expr(f"if(covered IS NULL OR start > covered, {gap}, NULL)")
    return (
        spans.withColumn("covered", prev_max_end)
        .groupBy("document")
        .agg(
            sort_array(collect_list(gap)).alias("stretches"), F.max("end").alias("rest")
        )
    )


def redact_secrets(
    docs: DataFrame,
    max_distance: int = MAX_PAIR_DISTANCE,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each detected span with ``placeholder``, preserving all rows and columns.

    Overlapping or adjacent spans are merged. Texts without spans, including nulls, are unchanged.
    """
    spans = find_spans(docs, max_distance)
    affected_keys = spans.select("document").distinct()
    # Slice a character array: that costs O(length), while a substring costs O(offset + length).
    segments = expr(
        "transform(array_append(stretches, (rest AS first, size(letters) - rest AS length)),"
        " stretch -> array_join(slice(letters, stretch.first + 1, stretch.length), ''))"
    )
    # The explode stops Spark from inlining the split into the transform and repeating it per range.
    chars = explode(array(split(sanitize_text("row.text"), "")))
    redacted = (
        skew_safe_join(
            join_documents(docs, affected_keys, "semi"),
            _find_unredacted_ranges(spans),
            ["document"],
        )
        .withColumn("letters", chars)
        .select(
            col("row").withField("text", array_join(segments, placeholder)).alias("row")
        )
    )
    return (
        join_documents(docs, affected_keys, "anti")
        .select("row")
        .union(redacted)
        .select("row.*")
    )

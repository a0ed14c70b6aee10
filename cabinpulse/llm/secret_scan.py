"""Detect and redact credentials using only built-in DataFrame functions.

Strong matches are always reported. Weak matches, such as a username, a host or a bare base64 string, are harmless on
their own. They are reported only when the other parts of a credential occur nearby in the same scope, either directly
or through a chain of matches. To check this, nearby matches are merged into intervals and each candidate is joined to
its interval. Texts with no candidates, which make up most of a corpus, are only prefiltered and never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrays_zip,
    coalesce,
    collect_list,
    collect_set,
    concat,
    count_if,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from cabinpulse.llm.columns import floor_div, let, sanitize_text
from cabinpulse.operators.joins import unique_column_name
from cabinpulse.session import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
BARE_KEY = "bare key"
ENDPOINT = "endpoint"
# A weak match is confirmed when all roles in any one of the tuples listed for its role occur nearby.
COMPLEMENTS = {
    IDENTIFIER: [(SECRET,), (BARE_KEY,)],
    SECRET: [(IDENTIFIER,), (ENDPOINT,)],
    BARE_KEY: [(IDENTIFIER,)],
    ENDPOINT: [(SECRET,), (IDENTIFIER, BARE_KEY)],
}


@dataclass(frozen=True)
class SecretPattern:
    """A regex detection rule for one part of a credential.

    The span is capture group 1 of `pattern`, which must end the match. Matches are leftmost and non-overlapping within
    a kind; spans shorter than `min_length` are then dropped. `hint` is a cheaper prefilter regex that must match every
    text that `pattern` matches.
    """

    name: str
    role: str
    pattern: str
    hint: str = ""
    min_length: int = 1
    weak: bool = False


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
# These prefilters scan prose much faster than the full patterns: the first runs its lookbehind only at a colon or
# equals sign, and the second skips through the text to find a run of twenty key characters.
_SECRET_ASSIGNMENT = (
    r"""[:=](?<=[\x20"'].|(?i:pass|word|wd|phrase|pin|secret|token|key).)"""
)
_LONG_RUN = rf"\A(?s:.{{0,19}}[^A-Za-z0-9+/_-])*+{_KEY_CHARACTER}{{20}}"
_LOGIN_NAMES = "user(?:_?name|_?id)?|login|uid|(?:client|app|tenant)_?id|account_?(?:name|id|sid)|access_?key_?id"
_PASSWORD_NAMES = "pass(?:word|wd|phrase)?|pwd|pin|secret|token|(?:api|secret|access|account|private)_?key"
_HOST = r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?(?::\d+)?"

STRONG_PATTERNS = (
    SecretPattern(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)",
        _SECRET_ASSIGNMENT,
        min_length=6,
    ),
    SecretPattern("access", IDENTIFIER, "(AKIA[A-Z0-9]{16,})", _LONG_RUN),
    SecretPattern("hex", SECRET, "([0-9a-f]{24,})", _LONG_RUN),
)
WEAK_PATTERNS = (
    SecretPattern(
        "login",
        IDENTIFIER,
        rf"(?<![A-Za-z])(?i:{_LOGIN_NAMES}){_ASSIGNMENT_OPERATOR}([A-Za-z0-9_.@+-]+)",
        weak=True,
    ),
    SecretPattern(
        "url_login", IDENTIFIER, r"://(?!\[)([^\s:/@]+)(?=:[^\s/@]+@)", weak=True
    ),
    SecretPattern("session_access", IDENTIFIER, "(ASIA[A-Z0-9]{16,})", weak=True),
    # Ignore values that start like a placeholder or a variable reference.
    SecretPattern(
        "password",
        SECRET,
        rf"""(?<![A-Za-z])(?i:{_PASSWORD_NAMES}){_ASSIGNMENT_OPERATOR}(?![\[<{{*]|\$[A-Z{{(])([^\s"',;]+)""",
        _SECRET_ASSIGNMENT,
        weak=True,
    ),
    SecretPattern(
        "url_password", SECRET, r"://[^\s:/@]*:(?!\[)([^\s/@]+)(?=@)", weak=True
    ),
    SecretPattern(
        "key",
        BARE_KEY,
        f"(?<!{_KEY_CHARACTER})(?={_KEY_CHARACTER}{{32}})(?={_KEY_CHARACTER}*[A-Z])(?={_KEY_CHARACTER}*[a-z])"
        f"({_KEY_CHARACTER}+={{0,2}})",
        _LONG_RUN,
        weak=True,
    ),
    SecretPattern(
        "endpoint",
        ENDPOINT,
        rf"(?:://(?:[^\s/@]*@)?|(?<![A-Za-z])(?i:host(?:_?name)?|server|endpoint){_ASSIGNMENT_OPERATOR}(?![a-z:+]{{1,30}}://))({_HOST})",
        weak=True,
    ),
)
SECRET_PATTERNS = STRONG_PATTERNS + WEAK_PATTERNS

# A scope ends before a blank line, a `[section]` line or a `---` line.
_SCOPE_BREAK = SecretPattern(
    "break", "break", r"(\n)(?=[\x20\t\r]*+(?:\[[^\]\n]{1,80}\]|---)?[\x20\t\r]*+\n)"
)
_SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"
_PAGE_SIZE = 4096


def _may_contain_secrets(text: Column, kinds: Sequence[SecretPattern]) -> Column:
    """Check whether the text has a strong match, a secret or a bare key, since every finding requires one."""
    required = [
        kind for kind in kinds if not kind.weak or kind.role in (SECRET, BARE_KEY)
    ]

    def has_match(col: Column, hint: str) -> Column:
        return col.rlike(hint) & col.rlike(
            "|".join(f"(?:{kind.pattern})" for kind in required if kind.hint == hint)
        )

    hints = dict.fromkeys(kind.hint for kind in required)
    return let(
        text,
        lambda col: reduce(or_, [has_match(col, hint) for hint in hints], lit(False)),
    )


def _find_matches(texts: DataFrame, kinds: Sequence[SecretPattern]) -> DataFrame:
    """Return one row per match in each `doc`'s `text`, with its index in `kinds` (`place`), its span and its scope."""

    def extract_matches(kind_idx: int, kind: SecretPattern) -> Column:
        full_matches, values = (
            regexp_extract_all("text", lit(kind.pattern), group) for group in (0, 1)
        )
        zipped = arrays_zip(
            split("text", kind.pattern).alias("gap"),
            full_matches.alias("whole"),
            values.alias("value"),
        )
        metadata = {
            "place": kind_idx,
            "kind": kind.name,
            "role": kind.role,
            "weak": kind.weak,
            "least": kind.min_length,
        }
        return transform(
            zipped,
            lambda match, match_idx: struct(
                *(lit(value).alias(name) for name, value in metadata.items()),
                match_idx.alias("number"),
                (F.length(match.gap) + F.length(match.whole)).alias("advance"),
                F.length(match.whole).alias("whole_length"),
                F.length(match.value).alias("length"),
            ),
        )

    # Spark's regex extraction returns no offsets, so derive them from a running sum of gap and match lengths.
    all_matches = concat(
        *(
            extract_matches(kind_idx, kind)
            for kind_idx, kind in enumerate([*kinds, _SCOPE_BREAK])
        )
    )
    matches = (
        texts.select("doc", inline(all_matches))
        .filter(F.col("length").isNotNull())
        .repartition("doc")
    )
    end = (
        F.sum("advance")
        .over(Window.partitionBy("doc", "place").orderBy("number"))
        .cast("int")
    )
    spans = (
        matches.withColumn("end", end)
        .withColumn("start", expr("end - length"))
        .filter("length >= least")
    )

    window = Window.partitionBy("doc").orderBy("start")
    is_break = F.col("place") == len(kinds)
    strong_end = F.max(when(~F.col("weak"), F.col("end")).otherwise(-1)).over(window)
    scoped = spans.withColumns(
        {
            "scope": count_if(is_break).over(window),
            "covered": F.col("end") <= strong_end,
        }
    )
    return scoped.filter(~is_break).select(
        "doc",
        "scope",
        "start",
        "end",
        "whole_length",
        "place",
        "kind",
        "role",
        "weak",
        "covered",
    )


def _confirm_weak_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Return weak matches that share an interval with their complements and are not contained in a strong match.

    A match extends the previous interval if it starts within `reach` of that interval's last character. Each candidate
    therefore joins to exactly one interval, regardless of the number or length of matches in the text.
    """
    window = Window.partitionBy("doc", "scope").orderBy("start", "place")
    prev_last_pos = (
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1)) - 1
    )
    flagged = matches.withColumn("opens", F.col("start") - prev_last_pos > reach)
    with_interval = flagged.withColumn("interval", count_if("opens").over(window))
    intervals = with_interval.groupBy("doc", "scope", "interval").agg(
        collect_set("role").alias("near")
    )
    candidates = with_interval.filter("weak AND NOT covered").join(
        intervals, ["doc", "scope", "interval"]
    )
    conditions = [
        reduce(
            and_,
            [array_contains("near", required) for required in required_roles],
            F.col("role") == role,
        )
        for role, options in COMPLEMENTS.items()
        for required_roles in options
    ]
    return candidates.filter(reduce(or_, conditions)).select(*matches.columns)


def scan_secrets(
    docs: DataFrame,
    kinds: Sequence[SecretPattern] = SECRET_PATTERNS,
    reach: int = 400,
    text: str = "text",
    output: str = "secrets",
    whole_matches: bool = False,
) -> DataFrame:
    """Add an `output` column of (`kind`, `start`, `end`) spans, using 0-based, end-exclusive code point offsets.

    Spans are sorted by start, then by their order in `kinds`; spans of different kinds may overlap. Strong matches are
    always reported. A weak match requires its `COMPLEMENTS` in the same chain of matches, where each starts at most
    `reach` characters after the last character of an earlier one. A blank, `[section]` or `---` line ends a chain.

    By default, a span covers only the value to redact. With `whole_matches`, strong spans cover the full regex match,
    such as an assignment including its name. This does not affect which matches are reported.

    Null, empty and clean texts get an empty array. No id column is required: each row is scanned independently,
    including duplicates. An existing `output` column is replaced.
    """
    if reach < 1:
        raise ValueError("reach must be at least 1")
    id_col = unique_column_name(docs, "_doc")
    is_candidate = _may_contain_secrets(sanitize_text(text), kinds)
    # Checkpoint so that the generated row ids stay stable if an executor is lost.
    candidates = materialize(
        docs.filter(is_candidate).withColumn(id_col, monotonically_increasing_id())
    )
    matches = materialize(
        _find_matches(
            candidates.select(id_col, sanitize_text(text)).toDF("doc", "text"), kinds
        )
    )
    strong_matches = matches.filter("NOT weak")
    if whole_matches:
        strong_matches = strong_matches.withColumn(
            "start", F.col("end") - F.col("whole_length")
        )
    reported = strong_matches.unionByName(_confirm_weak_matches(matches, reach))
    sorted_spans = sort_array(collect_list(struct("start", "place", "end", "kind")))
    spans = transform(
        sorted_spans, lambda span: struct(span.kind, span.start, span.end)
    ).cast(_SPANS_TYPE)
    findings = reported.groupBy(F.col("doc").alias(id_col)).agg(spans.alias(output))

    no_spans = array().cast(_SPANS_TYPE)
    scanned = (
        candidates.drop(output)
        .join(findings, id_col, "left")
        .withColumn(output, coalesce(output, no_spans))
    )
    return (
        docs.filter(~is_candidate)
        .drop(output)
        .withColumn(output, no_spans)
        .union(scanned.drop(id_col))
    )


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each run of overlapping or adjacent spans in the text with `placeholder`."""
    # With starts and ends sorted separately, unredacted gaps occur exactly where a start exceeds the previous end.
    ends = concat(array(lit(0)), sort_array(spans["end"]))
    starts = concat(sort_array(spans["start"]), array(F.length(text)))
    all_gaps = zip_with(
        ends,
        starts,
        lambda end, start: struct(end.alias("at"), (start - end).alias("length")),
    )
    gaps = F.filter(
        all_gaps, lambda gap, i: (gap["length"] > 0) | (i == 0) | (i == size(spans))
    )

    # Substring cost is linear in the start offset, so extract each gap from only the pages it spans.
    def extract_gap(pages: Column, gap: Column) -> Column:
        gap_pages = F.slice(
            pages,
            floor_div(gap["at"], _PAGE_SIZE) + 1,
            floor_div(gap["length"], _PAGE_SIZE) + 2,
        )
        return array_join(gap_pages, "").substr(
            gap["at"] % _PAGE_SIZE + 1, gap["length"]
        )

    all_pages = regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_SIZE}}}"), 0)
    return let(
        all_pages,
        lambda pages: array_join(
            transform(gaps, lambda gap: extract_gap(pages, gap)), placeholder
        ),
    )


def redact_secrets(
    docs: DataFrame,
    kinds: Sequence[SecretPattern] = SECRET_PATTERNS,
    reach: int = 400,
    text: str = "text",
    placeholder: str = "[REDACTED]",
    length: str | None = None,
) -> DataFrame:
    """Replace the spans found by `scan_secrets` with `placeholder`, merging overlapping or adjacent spans.

    All rows are kept, and rows without findings (including null texts) are unchanged. In the other rows, only the text
    and the optional `length` column are updated; the latter is set to the redacted text's length in code points.
    """
    spans_col = unique_column_name(docs, "_secrets")

    def update_matched(df: DataFrame, column: str, value: Column) -> DataFrame:
        return df.withColumn(
            column, when(size(spans_col) > 0, value).otherwise(F.col(column))
        )

    scanned = scan_secrets(docs, kinds, reach, text, spans_col)
    redacted = update_matched(
        scanned, text, _redact_spans(sanitize_text(text), F.col(spans_col), placeholder)
    )
    return (
        redacted if length is None else update_matched(redacted, length, F.length(text))
    ).drop(spans_col)

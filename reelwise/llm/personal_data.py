"""Detection and redaction of personal data (PII), using only built-in DataFrame functions.

Regular expressions with validity checks detect the standard PII types. Those matches then seed a
bootstrapped extraction (Agichtein and Gravano, 2000): the words preceding a known value form a
pattern, confidence propagates between patterns and values for a few passes, and any
identifier-like token that follows a trusted pattern is also reported. For example, if "call me on"
often precedes a valid phone number, a local number after "call me on" in another text is detected.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.llm.frames import SizedTable
from reelwise.sources.scratch import written_copy

OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Contribution of each digit from 0 to 9 to the Luhn checksum when in a doubled position.
LUHN_DOUBLED = "0246813579"
# Patterns consist of lower-cased words; the punctuation between them is ignored.
PATTERN_WORD = r"[\p{L}\p{N}]+"
# A pattern must occur within this many characters before its value.
PATTERN_CONTEXT_CHARS = 100


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", LUHN_DOUBLED)
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    reversed_digits = F.split(F.reverse(_extract_digits(value)), "")
    checksum = F.aggregate(
        F.transform(reversed_digits, luhn_term), F.lit(0), lambda acc, x: acc + x
    )
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


@dataclass(frozen=True)
class PiiType:
    """A PII type with its `regex`, a cheaper prefilter regex (`telltale`) and a validity check."""

    name: str
    regex: str
    telltale: str
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)


# The lookbehinds and possessive quantifiers do not change the matches. They keep matching linear
# and prevent stack overflows on very long runs of letters or digits.
PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    PiiType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"\.[0-9]++\.[0-9]",
        lambda value: value.rlike(rf"^{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}$"),
    ),
    PiiType("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_valid_card_number),
    PiiType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
    # At least six characters, including a digit. Only reported when it follows a trusted pattern.
    PiiType(
        "identifier",
        r"(?<![\w./@-])(?=[A-Za-z_./@-]*+[0-9])\w++(?:[./@-]\w++)*+",
        "[0-9]",
        lambda value: F.length(value) >= 6,
    ),
)
IDENTIFIER_TYPE_INDEX = len(PII_TYPES) - 1
BASE_PII_TYPES = [pii_type.name for pii_type in PII_TYPES[:IDENTIFIER_TYPE_INDEX]]


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrap settings. A trusted pattern needs `min_confidence` and `min_support` known values."""

    passes: int = 3
    min_confidence: float = 0.6
    min_support: int = 3

    def trusted_patterns(self, documents: DataFrame, mentions: DataFrame) -> SizedTable:
        """Score the pattern-value graph and return each trusted pattern with its confidence.

        A pattern's confidence is the mean confidence of its distinct values, smoothed by one
        unknown value, times the fraction of its occurrences in the corpus that precede any value.
        The second factor keeps common words from being trusted. Seeds have confidence 1; other
        values get the probability that at least one of their trusted patterns is correct (noisy-OR).
        """
        edges = mentions.select(F.explode("patterns").alias("pattern"), "value", "kind")
        edges = edges.groupBy("pattern", "value").agg(
            F.count("*").alias("times"),
            F.max(F.col("kind") != IDENTIFIER_TYPE_INDEX).alias("is_seed"),
        )
        edges = written_copy(edges)
        support = edges.groupBy("pattern").agg(
            F.count("*").alias("values"), F.sum("times").alias("filled")
        )
        support = SizedTable.of(support.filter(F.col("values") >= self.min_support))
        pattern_stats = support.counted_in(
            _find_pattern_occurrences(documents), "pattern"
        )
        pattern_stats = pattern_stats.withColumn(
            "focus", F.least(F.col("filled") / F.col("count"), F.lit(1.0))
        )
        candidates = SizedTable.of(
            pattern_stats.filter(F.col("focus") >= self.min_confidence)
        )
        if not candidates.count:
            return SizedTable.of(
                candidates.rows.select("pattern", F.col("focus").alias("confidence"))
            )

        graph = written_copy(candidates.onto(edges, "pattern"))
        seeds = edges.filter("is_seed").select("value", F.lit(1.0).alias("confidence"))
        evidence = seeds
        for _ in range(max(self.passes, 1)):
            noisy_or = 1 - F.product(1 - F.col("confidence"))
            known_values = SizedTable.of(
                evidence.groupBy("value").agg(noisy_or.alias("known"))
            )
            confidence = F.col("focus") * F.sum("known") / (F.col("values") + 1)
            scored = known_values.onto(graph, "value").groupBy(
                "pattern", "values", "focus"
            )
            scored = scored.agg(
                F.round(confidence, 9).alias("confidence"), F.count("*").alias("n")
            )
            is_trusted = (F.col("confidence") >= self.min_confidence) & (
                F.col("n") >= self.min_support
            )
            trusted = SizedTable.of(
                scored.filter(is_trusted).select("pattern", "confidence")
            )
            evidence = seeds.union(
                trusted.onto(graph, "pattern").select("value", "confidence")
            )
        return trusted


def find_personal_data(
    documents: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add `spans`, an array of (kind, start, end) in code points, sorted by start and then kind.

    Emails, IP addresses, card and phone numbers are the leftmost non-overlapping matches of each
    type that pass validation; different types may overlap. `identifier` spans come from the learnt
    patterns and overlap no others. Null and empty texts have no spans. Duplicate rows are all
    annotated but count once as evidence, and rows with a null or shared doc_id get their own spans.
    """
    input_columns = [
        F.col("row")[name].alias(name) for name in documents.drop("spans").columns
    ]
    return _annotate_spans(documents, bootstrap).select(*input_columns, "spans")


def redact(
    documents: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each span from `find_personal_data` with its type label, keeping all rows and columns.

    For example, an email becomes `[EMAIL]`. A span nested in an earlier one gets no separate label.
    """
    text = F.col("row.text")
    redacted_text = F.when(
        F.size("spans") > 0, _replace_spans_with_labels(text, F.col("spans"))
    ).otherwise(text)
    annotated_df = _annotate_spans(documents, bootstrap)
    return annotated_df.select(
        F.col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")


def _annotate_spans(documents: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """Return each input row as a `row` struct, with its `spans`."""
    keyed_df = documents.select(_document_key(), F.struct("*").alias("row"))
    mentions = written_copy(find_mentions(documents))
    candidates = mentions.filter(F.col("kind") == IDENTIFIER_TYPE_INDEX).withColumn(
        "pattern", F.explode("patterns")
    )
    identifiers = bootstrap.trusted_patterns(documents, mentions).onto(
        candidates, "pattern", "semi"
    )
    pii_mentions = mentions.filter(F.col("kind") != IDENTIFIER_TYPE_INDEX).unionByName(
        identifiers.drop("pattern")
    )

    type_names = F.lit([pii_type.name for pii_type in PII_TYPES])
    spans = F.transform(
        F.sort_array(F.collect_set(F.struct("start", "kind", "end"))),
        lambda span: F.struct(
            type_names[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    spans_by_document = SizedTable.of(
        pii_mentions.groupBy("document").agg(spans.alias("spans"))
    )
    annotated_df = spans_by_document.onto(keyed_df, "document", "left", skewed=False)
    return annotated_df.select("row", F.coalesce("spans", F.array()).alias("spans"))


def find_mentions(documents: DataFrame) -> DataFrame:
    """Return each valid match with its document, type index, offsets, value and preceding `patterns`."""
    text = F.col("text")
    matches_by_type = [
        F.when(text.rlike(pii_type.telltale), _matches_and_gaps(text, pii_type.regex))
        for pii_type in PII_TYPES
    ]
    matches_df = (
        documents.filter(text.rlike("[0-9@]"))
        .select(_document_key(), "text")
        .select(
            "document", F.posexplode(F.array(*matches_by_type)).alias("kind", "matches")
        )
        .select("document", "kind", F.posexplode("matches").alias("number", "match"))
        .filter(F.col("match.value").isNotNull())
        .select(
            "document",
            "kind",
            "number",
            "match.value",
            (F.length("match.gap") + F.length("match.value")).alias("advance"),
            F.right("match.gap", F.lit(PATTERN_CONTEXT_CHARS)).alias("lead_in"),
        )
        .distinct()
    )
    document_window = Window.partitionBy("document")
    end_offset = F.sum("advance").over(
        Window.partitionBy("document", "kind").orderBy("number")
    )
    checks = [
        F.when(F.col("kind") == i, pii_type.is_valid(F.col("value")))
        for i, pii_type in enumerate(PII_TYPES)
    ]
    spans_df = matches_df.repartition("document").withColumn(
        "end", end_offset.cast("int")
    )
    spans_df = spans_df.withColumn("start", F.col("end") - F.length("value")).filter(
        F.coalesce(*checks)
    )

    is_base = F.col("kind") != IDENTIFIER_TYPE_INDEX
    prev_base_end = F.max(F.when(is_base, F.col("end"))).over(
        document_window.orderBy("start")
    )
    next_base_start = F.min(F.when(is_base, F.col("start"))).over(
        document_window.orderBy(F.desc("start"))
    )
    overlaps_base = F.coalesce(
        (prev_base_end > F.col("start")) | (next_base_start < F.col("end")),
        F.lit(False),
    )
    context_words = (
        F.try_element_at(_extract_pattern_words("lead_in"), F.lit(n)) for n in (-2, -1)
    )
    patterns = F.array_compact(_build_context_patterns(*context_words)).alias(
        "patterns"
    )
    filtered_df = spans_df.withColumn("stays", is_base | ~overlaps_base).filter("stays")
    return filtered_df.select("document", "kind", "start", "end", "value", patterns)


def _replace_spans_with_labels(text: Column, spans: Column) -> Column:
    """Return the text with each span replaced by its type label."""
    # Each piece is the text before a span plus its label; `reach` is the largest end offset so far.
    initial_state = F.struct(
        F.lit(0).alias("reach"), F.array(F.lit("")).alias("pieces")
    )

    def redact_characters(characters: Column) -> Column:
        def substring(start: Column, stop: Column) -> Column:
            length = F.greatest(stop - start, F.lit(0))
            return F.array_join(F.slice(characters, start + 1, length), "")

        def merge_span(state: Column, span: Column) -> Column:
            label = F.format_string("[%s]", F.upper(span.kind))
            pieces = F.array_append(
                state.pieces, F.concat(substring(state.reach, span.start), label)
            )
            next_state = F.struct(span.end.alias("reach"), pieces.alias("pieces"))
            return F.when(span.end > state.reach, next_state).otherwise(state)

        def finish(state: Column) -> Column:
            remainder = substring(state.reach, F.size(characters))
            return F.concat(F.array_join(state.pieces, ""), remainder)

        return F.aggregate(spans, initial_state, merge_span, finish)

    # Wrap in a single-element array so the split is evaluated once per text, not once per span.
    return F.transform(F.array(F.split(text, "")), redact_characters)[0]


def _document_key() -> Column:
    """Build a join key that distinguishes documents even if their doc_id is null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def _matches_and_gaps(text: Column, regex: str) -> Column:
    """Pair each match with the gap since the previous one; their cumulative lengths give offsets."""
    matches = F.regexp_extract_all(text, F.lit(regex), 0)
    pairs = F.arrays_zip(F.split(text, regex, -1), matches)
    return pairs.cast("array<struct<gap: string, value: string>>")


def _extract_pattern_words(column_name: str) -> Column:
    return F.regexp_extract_all(F.lower(column_name), F.lit(PATTERN_WORD), 0)


def _build_context_patterns(prev_word: Column, word: Column) -> Column:
    """Return the unigram and bigram patterns that end in `word`."""
    return F.array(word, F.concat(prev_word, F.lit(" "), word))


def _find_pattern_occurrences(documents: DataFrame) -> DataFrame:
    """Return one row per occurrence of any possible pattern. Only a few patterns' counts are shuffled."""
    words_df = documents.select(_extract_pattern_words("text").alias("word"))
    lagged_df = words_df.withColumn(
        "before", F.array_prepend("word", F.lit(None).cast("string"))
    )
    bigrams_df = lagged_df.select(F.inline_outer(F.arrays_zip("before", "word")))
    return bigrams_df.select(
        F.explode_outer(_build_context_patterns(F.col("before"), F.col("word"))).alias(
            "pattern"
        )
    )

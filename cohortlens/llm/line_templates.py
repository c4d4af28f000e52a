"""Boilerplate removal with a log-template tree.

The tree has a fixed depth, as in Drain (He et al., 2017): lines are routed by token count and then
by their leading tokens. Unlike Drain, which compares each line with earlier ones, each leaf infers
its variable fields from token frequencies, so the templates do not depend on input order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    get,
    isnull,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from cohortlens.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    bind,
    join_document_results,
    to_keyed_documents,
    materialize,
    materialize_result,
    word_count,
)
from cohortlens.operators.joins import join_skewed

WILDCARD = "<*>"

_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s\d]*+\d\S*"
# Shared text below this size is treated as a notice or log record, even if it is the whole document.
_MIN_BODY_BYTES = 200
# A template is body content if at least this fraction of the texts containing it are near duplicates.
_MIN_NEAR_COPIES = 0.25


def find_recurring_lines(
    docs: DataFrame,
    min_documents: int = 5,
    depth: int = 2,
    similarity: float = 0.7,
    body_share: float = 0.5,
) -> DataFrame:
    """Find lines whose template occurs in at least ``min_documents`` distinct texts.

    Returns ``doc_id, doc_key, line_number`` (zero-based) and ``template``. Lines share a template
    if they have the same token count, the same first ``depth`` tokens, and matching tokens at a
    ``similarity`` fraction of their positions. Tokens containing a digit are masked up front,
    unless that would leave the line without a letter. A rare variant of a frequent line gets its
    own template, which must meet the threshold independently.

    Exact duplicates count once, so neither duplicating a document nor repeating a line within one
    document makes it boilerplate. Blank lines are ignored.

    Near duplicates would flag each other's lines, removing their content from the corpus entirely.
    So when more than ``body_share`` of a text recurs, only its boilerplate is returned, and lines
    typical of such texts are left for near-duplicate removal. A share of 1 disables this exemption.
    """
    if (
        min_documents < 2
        or depth < 0
        or not (0 < similarity <= 1 and 0 < body_share <= 1)
    ):
        raise ValueError(
            "Need min_documents of 2 or more, a depth, and shares in (0, 1]"
        )

    def filter_recurring(lines: DataFrame, key: str) -> DataFrame:
        text_counts = lines.groupBy(key).agg(count_distinct("version").alias("texts"))
        recurring_keys = materialize(
            text_counts.filter(col("texts") >= min_documents).select(key)
        )
        return join_skewed(lines, recurring_keys, [key], "semi")

    def build_result() -> DataFrame:
        frequent_leaf_lines = filter_recurring(
            _assign_leaves(to_keyed_documents(docs), depth), "leaf"
        )
        normalized = frequent_leaf_lines.withColumn("line", _line_shape(col("line")))
        candidates = materialize(normalized.withColumn("shape", xxhash64("line")))
        templates = materialize(_learn_templates(candidates, min_documents, similarity))
        parsed = materialize(
            join_skewed(candidates.drop("line"), templates, ["leaf", "shape"])
        )
        recurring = materialize(filter_recurring(parsed, "template"))
        return _exclude_near_duplicate_bodies(recurring, body_share).select(
            *DOCUMENT_KEY_COLUMNS, "line_number", "template"
        )

    return materialize_result(docs.sparkSession, build_result)


def drop_recurring_lines(
    docs: DataFrame, count_as: str | None = None, **options
) -> DataFrame:
    """Remove the lines found by `find_recurring_lines` from ``text``, keeping every input row.

    The remaining lines keep their order and bytes. A text that loses all its lines becomes empty;
    null and empty texts are unchanged. Rows with null or duplicate ids are each cleaned based on
    their own text. Other columns pass through, and the ``count_as`` column, if given, is set to
    the number of dropped lines. Empty input produces an empty result.
    """
    recurring = find_recurring_lines(docs, **options)
    lines_to_drop = materialize(
        recurring.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            collect_set("line_number").alias("drop")
        )
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), size(lines) - 1), "drop")
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    text = col("doc.text")
    cleaned = when(isnull("drop"), text).otherwise(
        bind(split(text, "\n"), join_remaining_lines)
    )
    doc = col("doc").withField("text", cleaned)
    if count_as:
        doc = doc.withField(count_as, coalesce(array_size("drop"), lit(0)).cast("long"))
    return (
        join_document_results(to_keyed_documents(docs), lines_to_drop, "left")
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def _assign_leaves(docs: DataFrame, depth: int) -> DataFrame:
    """Return one row per non-blank line, with its ``leaf`` in the template tree."""
    texts = docs.withColumns(
        {"version": xxhash64("text"), "text_bytes": octet_length("text")}
    )
    numbered_lines = posexplode(split("text", "\n")).alias("line_number", "line")
    lines = texts.select(*DOCUMENT_KEY_COLUMNS, "version", "text_bytes", numbered_lines)
    prefix = regexp_extract("line", rf"^(?:\s*+\S++){{0,{depth}}}", 0)
    leaf = xxhash64(
        word_count("line"), _mask_numeric_tokens(_normalize_whitespace(prefix))
    )
    non_blank_lines = lines.filter(col("line").rlike(r"\S"))
    return non_blank_lines.withColumns({"leaf": leaf, "bytes": octet_length("line")})


def _exclude_near_duplicate_bodies(
    recurring: DataFrame, body_share: float
) -> DataFrame:
    """Filter out the ``recurring`` lines that form the body of a near-duplicate document."""
    shared_bytes = F.sum("bytes")
    is_near_duplicate = (shared_bytes > col("text_bytes") * body_share) & (
        shared_bytes >= _MIN_BODY_BYTES
    )
    texts = (
        recurring.select("version", "text_bytes", "line_number", "bytes")
        .distinct()
        .groupBy("version", "text_bytes")
        .agg(is_near_duplicate.alias("near_copy"))
    )
    near_duplicates = materialize(texts.filter("near_copy").drop("text_bytes"))
    flagged = join_skewed(recurring, near_duplicates, ["version"], "left").fillna(
        False, "near_copy"
    )
    flagged = materialize(flagged.withColumn("template_key", xxhash64("template")))
    template_texts = flagged.select("template_key", "version", "near_copy").distinct()
    is_body = avg(col("near_copy").cast("int")) >= _MIN_NEAR_COPIES
    body_templates = (
        template_texts.groupBy("template_key")
        .agg(is_body.alias("near_copy"))
        .filter("near_copy")
    )
    return join_skewed(
        flagged, materialize(body_templates), ["template_key", "near_copy"], "anti"
    )


def _learn_templates(
    lines: DataFrame, min_documents: int, similarity: float
) -> DataFrame:
    """Infer a ``template`` for each ``leaf, shape`` that is similar enough to others in its leaf.

    A token's support is the number of lines in the leaf that contain it at the same position. A
    line's ``backbone`` is the minimum support among the top ``similarity`` fraction of its tokens,
    ranked by support. Tokens with at most half that support are variable fields.
    """
    shapes = lines.groupBy("leaf", "shape", "line").agg(
        count_distinct("version").alias("texts")
    )
    tokens = (
        materialize(shapes)
        .selectExpr("leaf", "shape", "texts", "split(line, ' ') AS tokens")
        .selectExpr("*", "size(tokens) AS length")
        .selectExpr(
            "leaf",
            "shape",
            "texts",
            "length",
            "posexplode(tokens) AS (position, token)",
        )
        .withColumn("field", xxhash64("leaf", "position", "token"))
    )
    support = tokens.groupBy("field").agg(F.sum("texts").alias("support"))
    frequent_fields = materialize(support.filter(col("support") >= min_documents))
    fields_by_support = sort_array(
        collect_list(struct("support", "position", "token")), asc=False
    )
    min_matches = ceil(col("length") * lit(similarity).cast("decimal(7, 6)")).cast(
        "int"
    )
    supported_shapes = (
        join_skewed(tokens, frequent_fields, ["field"])
        .groupBy("leaf", "shape", "length")
        .agg(fields_by_support.alias("fields"))
        .withColumn("backbone", get("fields", min_matches - 1)["support"])
        .filter("backbone IS NOT NULL")
    )
    constants = transform(
        F.filter("fields", lambda field: 2 * field["support"] > col("backbone")),
        lambda field: field.dropFields("support"),
    )
    return supported_shapes.select(
        "leaf", "shape", bind(constants, _with_wildcards).alias("template")
    )


def _with_wildcards(constants: Column) -> Column:
    variable_positions = array_except(
        sequence(lit(0), col("length") - 1), constants["position"]
    )
    variables = transform(
        variable_positions,
        lambda position: struct(
            position.alias("position"), lit(WILDCARD).alias("token")
        ),
    )
    return array_join(sort_array(concat(constants, variables))["token"], " ")


def _line_shape(line: Column) -> Column:
    def mask_if_letters_remain(normalized: Column) -> Column:
        return bind(
            _mask_numeric_tokens(normalized),
            lambda masked: when(masked.rlike(r"\p{L}"), masked).otherwise(normalized),
        )

    return bind(_normalize_whitespace(line), mask_if_letters_remain)


def _mask_numeric_tokens(line: Column) -> Column:
    return regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD)


def _normalize_whitespace(line: Column) -> Column:
    return trim(regexp_replace(line, r"\s+", " "))
